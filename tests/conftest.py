import tempfile

import pytest

from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="touchline-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-test-ckpt-"))
    yield session
