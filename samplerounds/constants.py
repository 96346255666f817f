"""Digit image dimensions and standardisation constants."""

IMAGE_SIZE = 28
PIXELS_PER_IMAGE = IMAGE_SIZE * IMAGE_SIZE
MAX_GREY = 255
N_CLASSES = 10

# Mean and standard deviation of handwritten digit pixel values after scaling to [0, 1].
GREY_MEAN = 0.1307
GREY_STD = 0.3081
