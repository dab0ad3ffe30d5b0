"""Generate a small, seeded market dataset that is much dirtier than real data.

All symbols, prices and deliberately malformed payloads are synthetic test data.
Timestamps fall on or near minute, hour, day and session boundaries, with frequent ties.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import T0, create_arrow_table, instant
from tickmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from tickmart.sources.schemas import SCHEMAS

# The last two symbols sort differently by code point than by UTF-16 code unit.
SYMBOLS = (
    "ACME",
    "acme",
    " ACME",
    "BOLT",
    "BOLT.B",
    "CRUX",
    "STILL",
    "FX:AB_CD",
    "COIN:AAA",
    "ALL",
    "Ａ",
    "\U0001f600",
)
NUM_DAYS = 125

_TIMES_OF_DAY = (
    0,
    1,
    MINUTE_MS,
    5 * MINUTE_MS,
    8 * HOUR_MS,
    27 * HOUR_MS // 2,
    29 * HOUR_MS // 2,
    20 * HOUR_MS,
)
_TIME_STEPS_MS = (
    0,
    0,
    0,
    1,
    -1,
    MINUTE_MS,
    MINUTE_MS + 1,
    -MINUTE_MS,
    5 * MINUTE_MS,
    5 * MINUTE_MS - 1,
    HOUR_MS,
)
_TIME_JITTER_MS = (0, 0, 0, 0, 0.5, 999.5)
_EXTREME_TIMESTAMPS = (
    "0001-01-09",
    "1582-10-10",
    "1899-12-31T23:59:59.999",
    "2262-05-01",
    "9999-12-20",
)
_INVALID_VALUES = (None, "", "n/a", "1,5", True, [1], {"x": 1})


def write_dataset(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_dirty_tables(seed: int = 0) -> dict[str, list]:
    draw = random.Random(seed)
    return {
        "raw_trades": trades(draw),
        "raw_price_targets": _generate_targets(draw),
        "raw_recommendations": _generate_recommendations(draw),
        "feed_frames": _frames(draw),
        "target_responses": _responses(draw, _generate_target_body),
        "rating_responses": _responses(draw, _generate_rating_body),
        "assets": _make_assets(),
        "asset_csv_lines": list(enumerate(_make_csv_lines(), start=-2)),
        "watchlists": _generate_watchlists(draw),
        "advisor_requests": _generate_requests(draw),
    }


def trades(draw: random.Random) -> list[tuple]:
    rows = []
    base_prices = dict.fromkeys(SYMBOLS, 100.0)
    for day in range(NUM_DAYS):
        market_return = draw.gauss(0, 0.03)
        for i, symbol in enumerate(SYMBOLS):
            base_prices[symbol] *= 1 + market_return * (i % 2) + draw.gauss(0, 0.015)
            if draw.random() < 0.3:
                continue
            event_time = T0 + day * DAY_MS + draw.choice(_TIMES_OF_DAY)
            for _ in range(draw.randint(1, 30 if symbol == "ACME" else 5)):
                event_time += draw.choice(_TIME_STEPS_MS)
                price = (
                    50.0
                    if symbol == "STILL"
                    else int(base_prices[symbol] * 2 + draw.randint(0, 1)) / 2
                )
                if draw.random() < 0.03:
                    price *= draw.choice(
                        (0, -1, 3, 0.5) if symbol in ("ACME", "BOLT.B") else (0, -1)
                    )
                delay_ms = draw.choice(
                    (0, 1000, 1000, 61_000, -5000, 2 * HOUR_MS, 20 * DAY_MS)
                )
                conditions = draw.choice(
                    ([], [], ["1"], ["1", "12", "1"], [""], [None], ["8", None])
                )
                volume = draw.choice((0.0, -3.0, 0.25, 1.0, 100.0, 100.0, 2500.0))
                ingested_at = instant(
                    (event_time + delay_ms) // 1000 * 1000
                    + draw.choice(_TIME_JITTER_MS)
                )
                rows.append(
                    (
                        f"{draw.getrandbits(40):x}",
                        symbol,
                        price,
                        volume,
                        event_time,
                        conditions,
                        ingested_at,
                    )
                )
    for row in draw.sample(rows, 60):
        reingested_at = row[6] + (
            instant(draw.choice((1000, 40 * DAY_MS))) - instant(0)
        )
        rows += draw.choice(
            (
                [row],
                [row] * 7,
                [(*row[:6], reingested_at)],
                [(row[0], "BOLT", 7.0, *row[3:6], reingested_at)],
            )
        )
    rows += [
        ("in-seconds", "ACME", 90.0, 1.0, T0 // 1000, [], instant(T0)),
        ("before-1970", "BOLT", 80.0, 1.0, -1, [], instant(T0)),
        ("", "", 1.0, 1.0, T0, [], instant(T0)),
        ("free", "ZERO", 0.0, 1.0, T0, [], instant(T0)),
        ("owed", "MINUS", -2.0, 1.0, T0, [], instant(T0)),
    ]
    for i, event_time in enumerate(_EXTREME_TIMESTAMPS):
        rows.append(
            (
                event_time,
                "CRUX",
                60.0 + 20 * i,
                2.0,
                epoch_ms(event_time),
                [],
                instant(T0 + NUM_DAYS * DAY_MS + i),
            )
        )
    draw.shuffle(rows)
    return rows


def _random_timestamp(draw: random.Random):
    day_start_ms = T0 + draw.randrange(0, NUM_DAYS, 5) * DAY_MS
    return instant(
        day_start_ms
        + draw.choice((0, MINUTE_MS, 8 * HOUR_MS))
        + draw.choice(_TIME_JITTER_MS)
    )


def _generate_targets(draw: random.Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        symbol = draw.choice((*SYMBOLS[:7], "ZERO", "NEVER"))
        ingested_at = _random_timestamp(draw)
        day = min(ingested_at, _random_timestamp(draw)).date()
        date_strings = [f"{day} 00:00:00"] * 6 + [
            f"{day}",
            "",
            "2025-02-30",
            "2025-1-5",
        ][: 4 if symbol == "CRUX" else 3]
        last_updated = (
            "None"
            if symbol == "BOLT" and draw.random() < 0.05
            else draw.choice(date_strings)
        )
        median = draw.choice((0.0, 50.0, 90.0, 100.0, 110.0, 400.0))
        high = draw.choice((101.0, 120.0))
        low = draw.choice((99.0, 130.0))
        rows.append((symbol, high, low, 105.0, median, 7, last_updated, ingested_at))
    return rows + rows[:20]


def _generate_recommendations(draw: random.Random) -> list[tuple]:
    periods = (
        "2024-11-01",
        "2024-12-01",
        "2025-01-01",
        "2025-03-01",
        "2025-04-01",
        "2025-03",
        "2024-13-01",
        "",
    )
    counts = (
        (30, 33, 27, 0, 0),
        (3, 4, 3, 0, 0),
        (2, 3, 5, 0, 0),
        (0, 1, 5, 2, 2),
        (0, 1, 6, 2, 1),
        (0, 0, 0, 0, 0),
    )
    rows = [
        (
            draw.choice(SYMBOLS[:6]),
            draw.choice(periods),
            *draw.choice(counts),
            _random_timestamp(draw),
        )
        for _ in range(200)
    ]
    return rows + rows[:20]


def _maybe_corrupt_record(draw: random.Random, record: dict):
    key = draw.choice(list(record))
    random_value = draw.random()
    if random_value < 0.03:
        return draw.choice(_INVALID_VALUES)
    if random_value < 0.06:
        return {
            name.upper() if name == key else name: value
            for name, value in record.items()
        }
    if random_value < 0.15:
        return record | {key: draw.choice(_INVALID_VALUES)}
    return record | {key: str(record[key])} if random_value < 0.3 else record


def _serialize_with_faults(draw: random.Random, value) -> str | None:
    text = json.dumps(
        value, indent=draw.choice((None, None, 1)), ensure_ascii=draw.random() < 0.5
    )
    invalid_payloads = (
        None,
        "",
        "<html>",
        text[:-2],
        text.replace('"', "'"),
        text + "]",
        text + text,
        "{}",
        "[]",
        "null",
        "7",
    )
    return draw.choice(invalid_payloads) if draw.random() < 0.15 else text


def _frames(draw: random.Random) -> list[tuple]:
    rows = []
    for frame_id in draw.sample(range(-500, 500), 400):
        received_ms = (
            T0
            + draw.randrange(105, 111) * DAY_MS
            + draw.choice((-0.001, 0, 999.999, HOUR_MS))
        )
        ticks = [
            {
                "s": draw.choice((*SYMBOLS, "", 5)),
                "p": draw.choice((100, 99.0, 101.0, 0, -1.5, 1e-7, 250.25)),
                "v": draw.choice((1, 0, -2, 0.5)),
                "t": draw.choice(
                    (int(received_ms), int(received_ms), received_ms + 0.9, 0, 0.5, -5)
                ),
                "c": draw.choice((None, [], ["1", "é"], [1, 12], 4, "12")),
            }
            for _ in range(draw.choice((0, 1, 3, 18)))
        ]
        data = [_maybe_corrupt_record(draw, tick) for tick in ticks]
        message = {"data": data, "type": draw.choice(["trade"] * 8 + ["ping", "Trade"])}
        rows.append(
            (
                frame_id,
                _serialize_with_faults(draw, _maybe_corrupt_record(draw, message)),
                instant(received_ms),
            )
        )
    return rows


def _generate_target_body(draw: random.Random):
    prices = {
        f"target{name}": draw.choice((0, 90, 110.5, 120.25))
        for name in ("High", "Low", "Mean", "Median")
    }
    metadata = {
        "symbol": draw.choice(SYMBOLS),
        "lastUpdated": f"{_random_timestamp(draw).date()} 00:00:00",
    }
    return _maybe_corrupt_record(
        draw, {**metadata, **prices, "numberOfAnalyst": draw.choice((0, 12, 7.9))}
    )


def _generate_rating_body(draw: random.Random):
    def generate_monthly_rating() -> dict:
        counts = {
            name: draw.choice((0, 1, 9, 9, 2.5))
            for name in ("strongBuy", "buy", "hold", "sell", "strongSell")
        }
        return {
            "symbol": draw.choice(SYMBOLS),
            "period": f"2025-0{draw.randint(1, 4)}-01",
            **counts,
        }

    return (
        [
            _maybe_corrupt_record(draw, generate_monthly_rating())
            for _ in range(draw.randint(0, 5))
        ]
        if draw.random() < 0.95
        else generate_monthly_rating()
    )


def _responses(draw: random.Random, generate_body) -> list[tuple]:
    statuses = [200] * 12 + [203, 429, 500, None]
    return [
        (
            i,
            draw.choice(SYMBOLS),
            draw.choice(statuses),
            _serialize_with_faults(draw, generate_body(draw)),
            instant(T0 + i * 999_999.5),
        )
        for i in range(300)
    ]


def _make_assets() -> list[tuple]:
    return [
        ("ACME", "Acme, Inc.", "Stock"),
        ("BOLT", None, "Stock"),
        ("BOLT.B", 'Bolt "B"', None),
        ("CRUX", "Crux", "Fund"),
        ("STILL", "Still", "ALL"),
        ("FX:AB_CD", "Ab / Cd", "Forex"),
        ("COIN:AAA", "Aaa 工業", "Crypto"),
        ("IDLE", "Never traded", "Crypto"),
    ]


def _make_csv_lines() -> list[str]:
    header = "symbol,asset_name,category"
    return [
        header,
        'ACME,"Acme, Inc.",Stock',
        "BOLT,,Stock",
        '"BOLT.B","Bolt ""B""",""',
        "CRUX,Crux,Fund",
        "CRUX,Crux Two,Fund",
        "",
        "   ",
        ",,",
        " , , ",
        ",No symbol,Stock",
        " ACME , padded ,Stock",
        "#HASH,back\\slash,Stock",
        'PATH,"ends in\\",Stock',
        "TWO,fields",
        'TWO,"fields, really"',
        "FOUR,fields,Stock,",
        "FOUR,fields,Stock,extra",
        header,
        '"symbol",asset_name,category',
        "COIN:AAA,Aaa 工業,",
    ]


def _generate_watchlists(draw: random.Random) -> list[tuple]:
    entries = (
        *SYMBOLS[1:],
        "\tBOLT ",
        "\x0bCRUX\x0c",
        "\xa0CRUX",
        "",
        "UNKNOWN",
        "ZERO",
        "MINUS",
    )
    watchlists = [None, "", " , ,", "STILL", "BOLT"]
    watchlists += [
        ",".join(draw.choices(entries, k=draw.randint(1, 14))) for _ in range(25)
    ]
    return list(enumerate(watchlists))


def _generate_requests(draw: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            draw.choice((None, 999, *range(30))),
            draw.choice((None, 0.0, -5.0, 1000.0, 2500.0)),
            draw.choice((None, 0.0, -0.0, -3.5, 0.01, 2.0, 1e300)),
            instant(T0),
        )
        for request_id in range(300)
    ]
    return rows + rows[:10]
