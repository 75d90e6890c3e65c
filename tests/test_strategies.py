"""The sweep of moving averages and the value of the golden-cross strategy by day."""

import datetime as dt
import random

import pytest

from sigframe.operators import strategies
from sigframe.operators import strategies_sql as S
from tests.helpers import assert_same_rows, duck, sf_dir

CASES = [
    (strategies.run_moving_average_sweep, S.MOVING_AVERAGE_SWEEP),
    (strategies.run_equity_curve, S.EQUITY_CURVE),
]
DAY = 1_440


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), sql)


def simulated(closes, short, long):
    """Returns of one coin's sales, bar by bar."""
    def side(end):
        a, b = sum(closes[end - short:end]) * long, sum(closes[end - long:end]) * short
        return (a > b) - (a < b)

    held, gains = None, []
    for end in range(long + 1, len(closes) + 1):
        now, earlier, close = side(end), side(end - 1), closes[end - 1]
        if now > 0 >= earlier and held is None and close:
            held = close
        elif now < 0 <= earlier and held is not None:
            gains.append(close / held - 1)
            held = None
    return gains
