"""Generate small, schema-valid input tables full of edge cases. All rows, including malformed text, are synthetic.

Keys have low cardinality, so record versions conflict, and one hot key of each kind holds a third of the rows.
Every nullable column contains some nulls, arrival times are out of sequence order, and timestamps fall on the
boundaries that the jobs use: midnight, 20 seconds, 600 seconds, 30 minutes and 24 hours.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from shoptide.schemas import RAW_TABLES

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)
CUTOVER_TIME = datetime(2024, 3, 16, tzinfo=UTC)
MAX_BIGINT = 2**63 - 1

DEVICES = [
    "",
    "d1",
    "D1",
    "d1 ",
    "设备",
    "\uffff",
    "😀",
    *(f"d{number}" for number in range(2, 14)),
]
USERS = [*range(1, 25), 0, -3, MAX_BIGINT]
SKUS = [*range(1, 16), MAX_BIGINT - 1]
TEXTS = [
    "",
    " padded ",
    "plain",
    'quote " and \\',
    "晴岚 😀",
    "two\nlines",
    "null",
    "7",
    "a,b",
    "long " * 400,
]
STATUSES = ["unpaid", "unpaid", "paid", "PAID", "cancelled", "done", "refunded", ""]
PRICES = [
    Decimal(text)
    for text in (
        "0.00",
        "0.00",
        "0.01",
        "9.99",
        "33.33",
        "100.00",
        "-5.50",
        "99999999.99",
    )
]
BIRTHDAYS = [
    *(
        "2004-03-19",
        "2004-03-20",
        "1993-03-22",
        "1993-03-23",
        "2004-09-01",
        "1993-09-01",
        "2030-01-01",
        "1900-01-01",
    ),
    *(
        "",
        "2023-02-29",
        "2000-2-3",
        " 2000-02-03",
        "21.07.1988",
        "0000-00-00",
        "2000-02-03 00:00:00",
    ),
]
INVALID_TIMESTAMPS = [
    -1,
    0,
    1_709_251_200,
    1_709_251_200_000_000,
    946_684_799_999,
    4_102_444_800_000,
    -(2**63),
    MAX_BIGINT,
]
BOUNDARY_TIMESTAMPS = [946_684_800_000, 4_102_444_799_999, 2_024_784_000_000]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "oops",
    "7",
    "null",
    '"a"',
    "[{}]",
    '{"start": {',
    "{} {}",
    "{},{}",
    "{}]",
    "{'a': 1}",
]


class DirtyDataRandom(Random):
    """Random generator that simulates nulls, key skew, boundary timestamps and duplicate delivery."""

    def maybe(self, value, nulls: float = 0.08):
        return None if self.random() < nulls else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def hot(self, values):
        """Return the first value (the hot key) a third of the time, otherwise a uniformly random value."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        days = self.choice([-30, -29, -14, -8, -7, -6, -2, -1, -1, 0, 0, 0, 1, 6, 7])
        seconds = self.choice(
            [0, 0, -1, 1, 2, 3, 1800, 3600, 3601, 43_200, self.randrange(86_400)]
        )
        return MIDNIGHT + timedelta(days, seconds)

    def near(self, timestamp: datetime) -> datetime:
        seconds = self.choice(
            [0, 0, 0, 0, 1, 12, 16, 19.999, 20, 20.001, 600, 601, 1200, 1202, 86_400]
        )
        return timestamp + timedelta(seconds=seconds * self.choice([1, 1, -1]))

    def delivered(self, messages: list[dict]) -> list[dict]:
        """Simulate at-least-once delivery: add retries, assign sequence numbers, add exact duplicates and shuffle."""
        retries = [
            message | {"received_at": self.moment()}
            for message in self.sample(messages, len(messages) // 10)
        ]
        sent = messages + retries
        sequenced = [
            message | {"seq": seq}
            for message, seq in zip(sent, self.sample(range(-5, 10**6), len(sent)))
        ]
        rows = (
            sequenced
            + self.choices(sequenced, k=len(sequenced) // 6)
            + [sequenced[0]] * 20
        )
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = DirtyDataRandom(seed)
    tables = _generate_shop_tables(rng, first_id=1)
    changes = [
        (table, row)
        for table, rows in _generate_shop_tables(rng, first_id=40).items()
        for row in rows
    ]
    tables |= {
        "start_log": [_generate_launch(rng) for _ in range(300)],
        "app_log": [
            {"received_at": rng.moment(), "body": _generate_log_body(rng)}
            for _ in range(300)
        ],
        "change_feed_object": [
            _generate_change_record(rng, *change, as_array=False) for change in changes
        ],
        "change_feed_array": [
            _generate_change_record(rng, *change, as_array=True) for change in changes
        ],
    }
    tables = {name: rng.delivered(rows) for name, rows in tables.items()} | {
        "documents": _generate_documents(rng)
    }
    return tables | {
        f"{name}_repair": rng.delivered(_generate_repairs(rng, tables[name]))
        for name in RAW_TABLES
    }


def _generate_shop_tables(rng: DirtyDataRandom, first_id: int) -> dict[str, list[dict]]:
    def generate_versions(
        count: int, key_column: str, keys: list, **columns: list
    ) -> list[dict]:
        return [
            {
                "received_at": rng.moment(),
                key_column: rng.hot(keys),
                **{name: rng.pick(v) for name, v in columns.items()},
            }
            for _ in range(count)
        ]

    dim_ids = [1, 2, 3, 4]
    sku_columns = {"price": PRICES, "sku_name": TEXTS, "create_time": [MIDNIGHT]}
    orders, order_lines = _generate_orders(rng, first_id)
    return {
        "order_info": orders,
        "order_detail": order_lines,
        "user_info": generate_versions(
            100,
            "id",
            USERS[:20],
            user_level=TEXTS,
            birthday=BIRTHDAYS,
            gender=["M", "F", "m", ""],
        ),
        "sku_info": generate_versions(
            100,
            "id",
            SKUS[:13],
            spu_id=dim_ids,
            tm_id=dim_ids,
            category3_id=[1, 2, 3, 10],
            **sku_columns,
        ),
        "spu_info": generate_versions(10, "id", dim_ids[:3], spu_name=TEXTS),
        "base_province": generate_versions(
            10, "id", dim_ids[:3], name=TEXTS, area_code=TEXTS, iso_code=TEXTS
        ),
        "base_trademark": generate_versions(10, "tm_id", dim_ids[:3], tm_name=TEXTS),
        "base_category3": generate_versions(
            10, "id", dim_ids[:3], name=TEXTS, category2_id=dim_ids[:2]
        ),
    }


def _generate_orders(
    rng: DirtyDataRandom, first_id: int
) -> tuple[list[dict], list[dict]]:
    orders, order_lines = [], []
    order_ids = range(first_id, first_id + 60)
    for order_id in order_ids:
        created_at, total = rng.moment(), Decimal("0.00")
        for line_number in range(
            60 if order_id == first_id else rng.choice([0, 1, 1, 2, 3, 5])
        ):
            price = rng.pick(PRICES)
            quantity = rng.pick([1, 1, 2, 3, 0, 120])
            # Only the first 25 lines count, so the hot order has more lines after the one that completes its total.
            total += (price or 0) * (quantity or 0) if line_number < 25 else 0
            line = {
                "id": 1000 * order_id + line_number,
                "order_price": price,
                "sku_num": quantity,
            }
            for parent_order_id in [
                order_id,
                *rng.choice([[]] * 8 + [[order_id], [rng.pick(order_ids)], [-1]]),
            ]:
                timestamps = {
                    "received_at": rng.near(created_at),
                    "create_time": rng.maybe(rng.near(created_at)),
                }
                sku_fields = {
                    "sku_id": rng.maybe(rng.hot(SKUS)),
                    "sku_name": rng.pick(TEXTS),
                }
                order_lines.append(
                    line | timestamps | sku_fields | {"order_id": parent_order_id}
                )
        user_id = rng.hot(USERS)
        discount = rng.choice(PRICES[:5])
        for _ in range(40 if order_id == first_id else rng.choice([1, 2, 3])):
            fields = {
                "province_id": rng.choice([1, 2, 3, 4]),
                "order_status": rng.choice(STATUSES),
                "user_id": rng.choice([user_id] * 6 + [rng.choice(USERS)]),
                "final_total_amount": total - discount,
                "benefit_reduce_amount": discount,
                "original_total_amount": total,
                "feight_fee": rng.choice(PRICES[:3]),
                "expire_time": created_at
                + timedelta(seconds=rng.choice([600] * 9 + [10**8])),
                "create_time": rng.choice([created_at] * 8 + [rng.moment()]),
                "operate_time": rng.near(created_at),
            }
            nullable_fields = {name: rng.maybe(value) for name, value in fields.items()}
            orders.append(
                {"received_at": rng.near(created_at), "id": order_id, **nullable_fields}
            )
    return orders, order_lines


def _generate_launch(rng: DirtyDataRandom) -> dict:
    event_time = rng.moment()
    epoch_ms = int(event_time.timestamp()) * 1000 + rng.choice([0, 0, 0, 1, -1])
    return {
        "received_at": rng.near(event_time),
        "mid": rng.maybe(rng.hot(DEVICES)),
        "uid": rng.maybe(rng.hot([*map(str, USERS), "", "01", " 1", "d1"]), nulls=0.3),
        **{name: rng.pick(TEXTS[:5]) for name in ("ar", "ch", "vc")},
        "start_info": rng.maybe(
            {
                "entry": rng.pick(["icon", "notice"]),
                "loading_ms": rng.pick([-1, 0, 900, 5000]),
            }
        ),
        "ts": rng.pick(
            [epoch_ms] * 10
            + [rng.choice(INVALID_TIMESTAMPS), rng.choice(BOUNDARY_TIMESTAMPS)]
        ),
    }


def _generate_log_body(rng: DirtyDataRandom) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_BODIES)
    launch = _generate_launch(rng)
    common = {
        name: rng.choice([launch[name]] * 15 + [7, True, ["d1"]])
        for name in ("mid", "uid", "ar", "ch", "vc")
    }
    page = {
        "page_id": rng.pick(["home", "detail", "", 3]),
        "stay_ms": rng.pick([0, 1500, "2500", "n/a", -4]),
    }
    page["item"] = launch["uid"]
    log = {
        "common": rng.choice([common] * 12 + [None, "d1", [common]]),
        "ts": rng.choice(
            [launch["ts"]] * 10 + [str(launch["ts"]), "n/a", 1_709_251_200_000.5, True]
        ),
        rng.choice(["start"] * 4 + ["Start"]): rng.choice(
            [{}, {"entry": "icon"}, {}, None, None, "{}", [{}], 0]
        ),
        "page": rng.choice([page] * 6 + [None, "home"]),
        "video": {"start": {"second": 0}},
    }
    return _serialize_json(
        rng, {name: value for name, value in log.items() if rng.random() < 0.95}
    )


def _generate_change_record(
    rng: DirtyDataRandom, table: str, row: dict, as_array: bool
) -> dict:
    message = {
        "received_at": CUTOVER_TIME
        + timedelta(hours=rng.choice([-1] + [0, 5, 30] * 60))
    }
    if rng.random() < 0.05:
        return message | {"body": rng.choice(MALFORMED_BODIES)}
    row_image = _generate_row_image(rng, row, as_array)
    if as_array:
        extra_elements = [
            None,
            7,
            [row_image],
            {},
            _generate_row_image(rng, row, as_array),
            _generate_row_image(rng, row, as_array),
        ]
        data = rng.sample(
            [row_image, *rng.sample(extra_elements, 2)], rng.choice([1, 2, 3])
        )
        op = rng.choice(["INSERT"] * 8 + ["UPDATE", "DELETE", "insert", "ALTER", None])
    else:
        data = row_image
        op = rng.choice(
            ["insert"] * 12
            + ["update", "bootstrap-insert", "delete", "INSERT", None, 1]
        )
    record = {
        "table": rng.choice(
            [table] * 40 + [table.upper(), "../odd=name%", "表" * 120, "", None, 5]
        ),
        "type": op,
        "ts": int(row["received_at"].timestamp()),
        "data": rng.choice(
            [data] * 30
            + [None, {}, [], [None], "text", row_image if as_array else [row_image]]
        ),
    }
    return message | {
        "body": _serialize_json(rng, record).replace(
            "_info", "_inf\\u006f", rng.choice([0] * 9 + [1])
        )
    }


def _generate_row_image(
    rng: DirtyDataRandom, row: dict, numbers_as_strings: bool
) -> dict:
    row_image: dict = {"remark": {"by": ["desk", None]}} if rng.random() < 0.1 else {}
    for name, value in row.items():
        if isinstance(value, datetime):
            value = rng.choice(
                [f"{value:%Y-%m-%d %H:%M:%S}"] * 25
                + ["0000-00-00 00:00:00", value.isoformat()]
            )
        elif isinstance(value, int | Decimal):
            number = float(value) if isinstance(value, Decimal) else value
            value = rng.choice(
                [str(value) if numbers_as_strings else number] * 40
                + [str(value), "n/a", "", "1.234", 2**63]
            )
        if name != "received_at" and rng.random() < 0.98:
            row_image[name] = value
    return row_image


def _generate_repairs(rng: DirtyDataRandom, source_rows: list[dict]) -> list[dict]:
    malformed_seqs = [
        row["seq"] for row in source_rows if row["body"] in MALFORMED_BODIES
    ]
    target_seqs = [
        rng.pick(
            [
                *malformed_seqs,
                *malformed_seqs,
                rng.choice(source_rows)["seq"],
                MAX_BIGINT,
            ]
        )
        for _ in range(40)
    ]
    return [
        dict(
            received_at=rng.moment(),
            source_seq=seq,
            body=rng.choice(source_rows)["body"],
        )
        for seq in target_seqs
    ]


def _serialize_json(rng: DirtyDataRandom, value: dict) -> str:
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.3, indent=rng.choice([None, None, None, 1])
    )


def _generate_documents(rng: DirtyDataRandom) -> list[dict]:
    words = [
        "with",
        "WITH",
        "With,",
        "without",
        "with2",
        "éwith",
        "_with_",
        "𝐚with",
        "😀with",
        "wıth",
        "and",
        "\n",
    ]
    return [
        {
            "doc_id": doc_id,
            "text": rng.maybe(" ".join(rng.choices(words, k=rng.randrange(5)))),
            "lang": rng.pick(["en"] * 4 + ["EN", "en "]),
            "source": rng.pick(TEXTS),
            "n_chars": rng.maybe(rng.choice([999, 1000, 1000, 5000, 5001]), nulls=0.3),
        }
        for doc_id in range(80)
    ]
