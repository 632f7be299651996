import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    """The smallest table folder and the one with NULLs and repeated rows."""
    return request.getfixturevalue(request.param)
