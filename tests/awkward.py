"""Generators for small random input tables with a high proportion of edge cases.

All data is synthetic, including the malformed CSV lines and the model responses.
"""

import random
from datetime import date, datetime, timedelta

from funnelhouse.schemas import ADS, FEEDS

# Event timestamps span the US daylight saving time transition on 2026-03-08.
_BASE_TIMESTAMPS = [
    *(
        datetime(2026, 2, day, 23, 30)
        for day in (1, 8, 9, 14, 15, 16, 17, 19, 22, 24, 28)
    ),
    datetime(2026, 3, 8, 1, 30),
]
_OFFSET_SECONDS = [0, 0, 0, 1, 30, 60, 1800, 3600, 5400, 86_400, 604_800]
_BAD_DATES = [
    None,
    "",
    "2026-2-9",
    "2026-02-30",
    "2026-02-16 ",
    "2026-02-16\n",
    "0000-01-01",
]
_CAMPAIGNS = ["C001"] * 6 + [
    "C002",
    "C003",
    "C007",
    "c001",
    " C001",
    "",
    "캠페인",
    "😀",
    "\uffee",
]
_USERS = ["77"] * 12 + [str(number) for number in range(20)] + ["077", "", "A1"]

_INSIGHT_LINES = [
    *(
        "## 1) 오늘 요약",
        "## 1) 오늘 요약 (3줄)",
        "## 1)",
        "## 2) 이상 징후",
        "## 3) 할 일",
        "## 4)",
    ),
    *(
        "# title",
        "## 5)",
        "x ## 1) 오늘 요약",
        "- fine",
        "- C001과 C002, xC003 C0071",
        "---",
        "-",
    ),
    *(
        "-- ANOMALY",
        "- 결제 불가",
        "결제  불가",
        "# 심각",
        "plain",
        "",
        "- " + "😀" * 200,
    ),
    *(
        "- [Owner: a | DUE: 2026-02-30] x",
        "-[Owner:|DUE:]",
        "- [Owner: b|  DUE: 2026-03-01 ] [y]",
    ),
    *(
        "- [owner: c | DUE: z] w",
        "-- [Owner: d | DUE: e] f",
        "- [Owner: g",
        "| DUE: h] i",
    ),
]
_SQL_PREFIXES = ["SELECT"] * 8 + [
    "select *",
    "```sql SELECT",
    "Try ```SQL select",
    "```select",
    "(",
]
_SQL_COLUMNS = [
    *(
        "clicks,",
        "a,",
        "b,",
        "c1,",
        "sum(ad_cost) AS spend,",
        "9lives,",
        "'it''s',",
        "headline",
    ),
    *(
        "x as 합계,",
        "x as y합계,",
        "drop됨,",
        "𝐀drop,",
        "created_at",
        "from_x",
        "daily_campaign_kpi.z",
    ),
]
_SQL_SOURCES = ["FROM mart.daily_campaign_kpi"] * 5 + [
    *(
        "from MART_DAILY_INSIGHT",
        "FROM mart_daily_insight_latest",
        "FROM raw.ad_events",
    ),
    *("FROM (", "가from mart_daily_insight", ""),
]
_SQL_SUFFIXES = [
    *(
        "LIMIT 5000",
        "limit 5001",
        "LIMIT 0005",
        "LIMIT " + "9" * 400,
        "LIMIT ALL",
        "가limit 9999",
    ),
    *(
        "k, other",
        "AS k ,x",
        "-- note",
        "/* x */",
        "JOIN x",
        "'delete'",
        "UNION SELECT 1 FROM t",
    ),
    *("WHERE a = 'x''y' AND b = 12.5", "WHERE a = 'open", "```", ";", "", "", ""),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    runs, files, lines = _random_landing_tables(rng)
    return {
        "ad_events": _with_duplicates(
            rng, [_random_ad_event(rng) for _ in range(3000)]
        ),
        "payment_events": _with_duplicates(
            rng, [_random_payment_event(rng) for _ in range(900)]
        ),
        "report_days": [
            (date(2026, 1, 31) + timedelta(day_offset),) for day_offset in range(40)
        ],
        "load_runs": runs,
        "landing_files": files,
        "landing_lines": lines,
        "insight_responses": [
            _random_insight(rng, response_id) for response_id in range(500)
        ],
        "ask_log": [_random_sql_request(rng, request_id) for request_id in range(1500)],
    }


def _maybe_null(rng, value, null_probability=0.04):
    return None if rng.random() < null_probability else value


def _random_timestamp(rng) -> datetime:
    offset = timedelta(seconds=rng.choice(_OFFSET_SECONDS))
    jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
    return rng.choice(_BASE_TIMESTAMPS) + offset + jitter


def _random_amount(rng) -> float | None:
    """Return None or a multiple of 0.25, so sums are exact and ties hold in any summation order."""
    return _maybe_null(rng, rng.choice([0.0, 0.0, -0.0, -1.5, rng.randrange(200) / 4]))


def _random_common_fields(rng) -> dict:
    event_ts = _random_timestamp(rng)
    event_date = str(event_ts.date() + timedelta(rng.choice([0] * 8 + [1, -1])))
    return {
        "event_date": rng.choice(_BAD_DATES) if rng.random() < 0.05 else event_date,
        "event_ts": _maybe_null(rng, event_ts),
        "campaign_id": _maybe_null(rng, rng.choice(_CAMPAIGNS)),
        "user_id": _maybe_null(rng, rng.choice(_USERS)),
    }


def _random_ad_event(rng) -> dict:
    event_types = ["impression"] * 5 + ["click"] * 4 + ["conversion"] * 2 + ["Click"]
    return _random_common_fields(rng) | {
        "event_type": _maybe_null(rng, rng.choice(event_types)),
        "ad_id": _maybe_null(
            rng, rng.choice(["A1", "A1", "A2", "A3", "77", 'a,"b"\\'])
        ),
        "device_os": _maybe_null(rng, rng.choice(["iOS", "Android", "Web ", ""])),
        "country": _maybe_null(rng, rng.choice(["KR", "NA", "한국"])),
        "cost": _random_amount(rng),
        "revenue": _random_amount(rng),
    }


def _random_payment_event(rng) -> dict:
    fail_reasons = [
        None,
        "",
        "timeout",
        "3ds_failed",
        "insufficient_funds",
        "(none)",
        "#other",
    ]
    return _random_common_fields(rng) | {
        "order_id": _maybe_null(
            rng, "O0" if rng.random() < 0.3 else f"O{rng.randrange(150)}"
        ),
        "amount": _random_amount(rng),
        "currency": _maybe_null(rng, rng.choice(["KRW", "USD"])),
        "status": _maybe_null(
            rng, rng.choice(["success"] * 3 + ["failed"] * 2 + ["pending"])
        ),
        "fail_reason": rng.choice(fail_reasons),
    }


def _with_duplicates(rng, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_landing_tables(rng) -> tuple[list, list, list]:
    runs, files, lines = [], [], []
    for run_id in range(40):
        day = date(2026, 2, 10) + timedelta(rng.randrange(14))
        runs.append(
            (run_id, day, datetime(2026, 3, rng.choice([1, 2])), rng.random() < 0.7)
        )
        for feed in FEEDS:
            columns = rng.sample(
                feed.columns, len(feed.columns) - (rng.random() < 0.08)
            )
            columns += rng.choice([[], ["remark"], ["amount", "cost"]])
            header = ",".join(
                rng.choice([name, name.upper(), f'"{name}"']) for name in columns
            )
            name = f"{feed.name}_{day:%Y%m%d}.csv" + rng.choice([""] * 15 + [".tmp"])
            files.append((len(files), run_id, name, header))
            for _ in range(rng.choice([0, 5, 12])):
                event = (
                    _random_ad_event(rng) if feed is ADS else _random_payment_event(rng)
                )
                event["event_date"] = _maybe_null(rng, str(day), 0.01)
                lines.append(
                    (len(lines), files[-1][0], _random_csv_line(rng, event, columns))
                )
    return runs, files, lines


def _random_csv_line(rng, event: dict, columns: list[str]) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        should_quote = '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    if rng.random() < 0.015:
        event = event | rng.choice(
            [{"event_ts": "2026-02-16 24:00:00"}, {"event_ts": "2026-02-16"}]
            + [{"cost": text, "amount": text} for text in ("NaN", " 1", "1d", "0x10")]
        )
    line = ",".join(format_field(event.get(name)) for name in columns)
    return rng.choices(
        [line, "", line + ",", line + '"', '"x"y' + line], [200, 5, 1, 1, 1]
    )[0]


def _random_insight(rng, response_id: int) -> tuple:
    text = "".join(
        rng.choice(["", "", " ", "\u3000\t"])
        + line
        + rng.choice(["\n", "\n", "\r\n", "\r", "\xa0\u2028", "\x85", "\n \n"])
        for line in rng.choices(_INSIGHT_LINES, k=rng.choice([0, 1, 6, 14]))
    )
    day = rng.choice(
        [f"2026-02-{rng.randrange(8, 26):02}"] * 9 + ["20260216", "../x", ""]
    )
    created_at = _maybe_null(rng, datetime(2026, 3, 1, rng.randrange(3)), 0.2)
    return response_id, day, rng.choice("ab"), _maybe_null(rng, text), created_at


def _random_sql_request(rng, request_id: int) -> tuple:
    parts = [
        rng.choice(_SQL_PREFIXES),
        *rng.choices(_SQL_COLUMNS, k=rng.randrange(4)),
        rng.choice(_SQL_SOURCES),
        *rng.choices(_SQL_SUFFIXES, k=rng.randrange(4)),
    ]
    words = " ".join(parts).split(" ")
    text = "".join(
        word + rng.choice([" "] * 6 + ["\n\t", "\xa0", "\u2028 "]) for word in words
    )
    response = rng.choices([text, None, "\u3000", ";", "```"], [60, 1, 1, 1, 1])[0]
    question = rng.choice(["", "\xa0"]) + rng.choice(
        ["", "매출은?", "Clicks?", "clicks?"]
    )
    return request_id, _random_timestamp(rng), question, rng.choice("ab"), response
