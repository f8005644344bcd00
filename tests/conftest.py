import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

# Scales to check against; TEST_SCALES=sf0.001,odd,sf0.01 adds the larger one.
SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session", params=SCALES)
def tables(request):
    from support import data_root
    return os.path.join(data_root(), request.param)
