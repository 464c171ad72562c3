"""Small input tables of edge cases. All symbols, prices and corrupt lines are synthetic."""

import math
from datetime import datetime, time, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import day, random_walk
from trendmill.sources.tables import SCHEMAS

EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -3.5)


def write_tables(data_dir, tables):
    """Write each input table to Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, record, strict=True))
            for record in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables():
    rng = np.random.default_rng(7)
    closes = _make_close_series()
    return {
        "daily_bars": _make_bar_versions(rng, closes, day),
        "intraday_bars": _with_duplicates(
            _make_bar_versions(rng, closes, _intraday_timestamp)
        ),
        "bar_updates": _with_duplicates(_make_updates(rng, closes)),
        "model_scores": _scores(rng, closes),
        "bar_files": _make_csv_files(rng),
    }


def make_ohlcv(rng, close):
    """Generate random open, high, low, close and volume values around the given close."""
    base_price = close if close is not None and math.isfinite(close) else 50.0
    low = base_price - rng.random()
    high = base_price + rng.random()
    return [
        rng.uniform(low, high),
        high,
        low,
        close,
        int(rng.integers(1, 5_000_000_000)),
    ]


def make_csv_text(rng, closes, first_day=0):
    lines = [
        ",".join(map(str, [day(first_day + i), *make_ohlcv(rng, close)]))
        for i, close in enumerate(closes)
    ]
    return "\n".join(["Date,Open,High,Low,Close,Volume", *lines, ""])


def _make_close_series():
    dirty_closes = random_walk(420, seed=4)
    for position, value in zip(
        (70, 71, 140, 200, 260, 330), EDGE_CASE_VALUES, strict=True
    ):
        dirty_closes[position] = value
    return {
        "AAA": random_walk(300, seed=1),
        "aaa": random_walk(200, seed=2),
        ' B, "Ø" \\': [None, math.nan, *random_walk(150, seed=3)],
        "HOLED": dirty_closes,
        "": random_walk(90, seed=5),
        "FLAT": [12.34] * 80,
        "HALTED": random_walk(60, seed=6) + [77.7] * 30 + random_walk(60, seed=7),
        "RISING": [10 + i / 8 for i in range(70)],
        "FIFTY": random_walk(50, seed=8),
        "FIFTY-ONE": random_walk(51, seed=9),
        "SINGLE": [5.0],
        "EMPTY": [None] * 60,
    }


def _intraday_timestamp(number):
    return datetime.combine(day(number // 7), time(9, 30)) + timedelta(
        hours=2 * (number % 7)
    )


def _make_bar_versions(rng, closes, timestamp_fn):
    """Return earlier versions of some bars, then every current bar, with each group shuffled."""
    current = [
        [symbol, timestamp_fn(i), *make_ohlcv(rng, close)]
        for symbol, series in closes.items()
        for i, close in enumerate(series)
    ]
    current[120][2], current[130][6], current[160][6], current[190][3] = (
        None,
        0,
        None,
        1.0,
    )
    superseded = [row[:2] + make_ohlcv(rng, 9.0) for row in current[::15]] + current[
        ::40
    ]
    rows = [
        group[i] for group in (superseded, current) for i in rng.permutation(len(group))
    ]
    return [(2**40 + 3 * i, *row) for i, row in enumerate(rows)]


def _with_duplicates(records):
    return records + records[::9] + records[:1] * 50


def _make_updates(rng, closes):
    symbols = ["AAA", "aaa", "HOLED", "FIFTY", "SINGLE", "NO-HISTORY"]
    records = []
    for update_id in range(300):
        symbol = symbols[rng.integers(len(symbols))]
        day_offset = len(closes.get(symbol, [])) + rng.integers(-4, 8)
        close = (
            EDGE_CASE_VALUES[update_id % 6]
            if update_id % 31 == 0
            else rng.uniform(80, 120)
        )
        is_withdrawn = (True, None, False, False, False)[rng.integers(5)]
        published_at = datetime(2022, 1, 1, int(rng.integers(4)))
        records.append(
            (
                update_id,
                symbol,
                day(day_offset),
                *make_ohlcv(rng, close),
                is_withdrawn,
                published_at,
            )
        )
    return records


def _scores(rng, closes):
    samplers = {
        1: rng.random,
        2: lambda: round(rng.random(), 1),
        3: lambda: 0.5,
        4: lambda: (None, math.nan, -1.0, 61.0, 0.0, 1.0, 0.6)[rng.integers(7)],
    }
    scores = [
        (model_id, symbol, day(day_offset), sample_score())
        for model_id, sample_score in samplers.items()
        for symbol in [*closes, "NO-BARS"]
        for day_offset in rng.integers(0, len(closes.get(symbol, [])) + 3, 40)
    ]
    scores += [(1, "HOLED", day(day_offset), 0.9) for day_offset in range(255, 335)]
    scores += [(5, "FLAT", day(day_offset), 0.7) for day_offset in range(5)]
    scores += [(6, "AAA", day(3), None)]
    return [(score_id, *score) for score_id, score in enumerate(scores)]


def _make_csv_files(rng):
    corrupt_lines = [
        "\ufeff",
        ' volume ,"CLOSE",Note,Low,High,Open,date,Close',
        '12.0, "5.5" ,"a, ""b""",1e0,+6.,.5,2020-01-02 16:00,junk',
        "1,N/A,,null,NaN,,2020-01-03,",
        "   ",
        '1,2,"open,3,4,5,2020-01-04,',
        "1,2,,3,4,5,2020-02-30,",
        "1.5,2,,3,4,5,2020-01-05,",
        "1,inf,,3,4,5,2020-01-06,",
        "9223372036854775808,2,,3,4,5,2020-01-07,",
        "1,2,3",
    ]
    return [
        (5, "Ø B+1%_5y_daily.csv", make_csv_text(rng, random_walk(140, seed=10))),
        (
            9,
            "Ø B+1%_recent_daily.csv",
            make_csv_text(rng, random_walk(20, seed=11), 130),
        ),
        (
            2,
            "Ø B+1%_recent_daily.csv",
            make_csv_text(rng, random_walk(30, seed=12), 135),
        ),
        (3, "DIRTY_1y_daily.csv", "\r\n".join(corrupt_lines)),
        (4, "plain.csv", make_csv_text(rng, random_walk(70, seed=13))),
        (6, "X_null_daily.csv", None),
        (7, "X_empty_daily.csv", ""),
        (
            8,
            "X_semicolons_daily.csv",
            "Date;Open;High;Low;Close;Volume\n2020-01-02;1;2;3;4;5",
        ),
    ]
