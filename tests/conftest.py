import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="cuppa-test-"))


@pytest.fixture(scope="session")
def spark(scratch):
    from cuppa.session import build_session
    session = build_session("local[4]", app_name="cuppa-tests", shuffle_partitions=4,
                            extra_conf={"spark.sql.session.timeZone": "UTC",
                                        "spark.sql.warehouse.dir": str(scratch / "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()
