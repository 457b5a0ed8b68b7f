import math
import os
import tempfile

import pytest

from bourse.session import build_session, ensure_checkpoint_dir


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, "bourse-tests", {"spark.driver.memory": "4g"})
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="bourse-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="bourse-test-")


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise_rows(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)
