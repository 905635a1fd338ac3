import itertools
import random
from datetime import datetime, timedelta

from martflow.operators.periods import validity_periods
from tests.helpers import make_df, collect_sorted


def test_validity_periods_merge_across_month_boundaries(spark):
    rng = random.Random(3)
    observations, expected = [], []
    for key in range(60):
        days = sorted(rng.sample(range(rng.choice([70, 900])), rng.randint(1, 60)))
        repeat_probability, value, history = rng.choice([0.2, 0.7, 1.0]), 0, []
        for day in days:
            value = (
                value if rng.random() < repeat_probability else rng.choice([0, 1, None])
            )
            history.append((datetime(2023, 12, 1) + timedelta(days=day), value))
        observations += [(key, *entry) for entry in history]
        runs = [
            list(run)
            for _, run in itertools.groupby(history, key=lambda entry: entry[1])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end_time, run[0][1], len(run))
            for run, end_time in zip(runs, end_times)
        ]

    rng.shuffle(observations)
    df = make_df(spark, "id long, seen timestamp_ntz, price long", *observations)
    assert collect_sorted(validity_periods(df, "id", "seen", "price")) == expected
