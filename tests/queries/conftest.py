import pytest

from tests.support.odd_tables import write_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def tables(spark, table_set, request, tmp_path_factory):
    """Return the input tables selected by ``--tables`` and their plain Python representation."""
    if table_set not in ("built", "empty"):
        return Tables(f"{request.getfixturevalue('test_data_dir')}/{table_set}")
    data_dir = tmp_path_factory.mktemp(table_set)
    write_tables(data_dir, empty=table_set == "empty")
    return Tables(str(data_dir))
