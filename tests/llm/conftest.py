import pytest

from runtally.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use two shuffle partitions, as these jobs' many small stages would otherwise run eight tasks each."""
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "2"}
    ):
        yield
