from samplerounds.cli import main

main()
