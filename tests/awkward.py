"""Small edge-case tables. All data, including card numbers and corrupt text, is synthetic.

The data is skewed: one account and one line make up a third of their tables. Arrival times have
ties, and gaps fall exactly on and just beyond the thresholds that the jobs use.
"""

import random
from collections.abc import Iterator, Sequence
from datetime import timedelta

from tests.support import timestamp_at

HOUR, DAY, MICRO = 3_600, 86_400, 1e-6

ACCOUNTS = [7, 7, 7, 7, 7, 1, 1, 2, 3, 4, -5, 2**63 - 1, 5_000_000_000, None]
PRODUCTS = [
    *("lamp", "lamp", "kettle", "Lamp", " lamp", "", "null"),
    *('a "b"\\c', "x,y", "😀", "\uffff", None),
]
ADDRESSES = [
    "1 Elm Row",
    "1 Elm Row",
    " 1 ELM row\t",
    "2 Été Way",
    "2 été way",
    "3, Oak",
    "",
    None,
]
EMAILS = [" A@x.test", "a@x.test", "É@x.test", " ", None]
GOOD_PRICES = [
    "$1",
    "$2.50",
    "$3.",
    "4",
    " $.5\t",
    "$$6",
    "-$7",
    "0",
    "$1e2",
    "9$",
    "$250",
]
BAD_PRICES = ["$1,000", "NaN", "1e999", "", "$", "€3", "1f", "1\u0085", "٣", None]
LINES = [
    "a",
    "a",
    "a",
    "a",
    "A",
    "a ",
    "",
    "a1",
    "a b",
    '"q", r',
    "é",
    "e\u0301",
    "😀",
    "\uffff",
]
TOKENS = [
    *(
        "1234",
        "1e10",
        "12.5f",
        "100d",
        "0x1p3",
        "-NaN",
        "Infinity",
        "abc",
        "",
        " ",
        "😀",
    ),
    *(
        "ABCD",
        "ABCD",
        "infinity",
        "-inf",
        "0x10",
        "1_000",
        "\tpadded\x01 ",
        "😀😀",
        "ab😀",
    ),
    *("１２３４", "1234\u2028", "\u00a0ab\u00a0", '"quoted', "two words", "\ufeffmark"),
]
INTEGERS = [
    "+007",
    "-0",
    "-3",
    "-2",
    "2147483647",
    "-2147483648",
    "2147483648",
    "0" * 30 + "4",
]
NOT_INTEGERS = [
    "",
    " 1",
    "1 ",
    "1.0",
    "1e2",
    "x",
    "--1",
    "+",
    "٣",
    "9223372036854775808",
    "null",
]
TIMES = [
    *("2024-01-25T10:02:54Z", "2024-01-25T10:02:54.000Z", "2024-01-25T10:02:54.12Z"),
    *(
        "2024-02-29T23:59:59.0001Z",
        "1969-12-31T23:59:59.999999999Z",
        "2024-09-29T03:00:00Z",
    ),
]
OTHER_TIMES = [
    *(
        "1706176974",
        "0",
        "17061769740",
        "+55988-11-28T21:33:20Z",
        "+55988-02-30T21:33:20Z",
    ),
    *(
        "2023-02-29T00:00:00Z",
        "2024-01-25T24:00:00Z",
        "2024-01-25T10:02:60Z",
        "",
        "null",
    ),
    *("2024-01-25 10:02:54Z", "2024-01-25T10:02:54", "2024-01-25T10:02:54.1234567890Z"),
]


def _generate_arrivals(
    rng: random.Random, count: int, gaps: Sequence[float]
) -> Iterator[dict]:
    seq, arrived_at = -20, timestamp_at(0)
    for _ in range(count):
        seq += rng.choice([1, 1, 2, 10**9])
        arrived_at += timedelta(seconds=rng.choice(gaps))
        yield {"seq": seq, "arrived_at": arrived_at}


def _random_price(rng: random.Random) -> str | None:
    return rng.choice(GOOD_PRICES * 6 + BAD_PRICES)


def _purchases(rng: random.Random) -> list[dict]:
    rows: list[dict] = []
    gaps = [0] * 30 + [HOUR / 2] * 20 + [HOUR] * 8 + [DAY] * 3 + [7 * DAY]
    delays = [0] * 8 + [MICRO, -MICRO, 1, 2, -2, 21, 600, HOUR, 3 * DAY, 60 * 365 * DAY]
    for arrival in _generate_arrivals(rng, 400, gaps):
        event_time = arrival["arrived_at"] - timedelta(seconds=rng.choice(delays))
        purchase = {
            "uid": rng.choice([*ACCOUNTS, 8]),
            "credit_card": rng.choice(
                [None, 1_000_000_000_000_001, rng.randrange(2_000)]
            ),
            "invoice_address": rng.choice(ADDRESSES),
            "price": _random_price(rng),
            "product": rng.choice(PRODUCTS),
            "event_time": rng.choice([event_time] * 15 + [None]),
        }
        is_duplicate = rows and rng.random() < 0.1
        rows.append({**(rng.choice(rows) if is_duplicate else purchase), **arrival})
    return rows


def _users(rng: random.Random, purchases: list[dict]) -> list[dict]:
    """Generate users, and reassign some purchases in place to accounts created around that time."""
    accounts = [*ACCOUNTS, 9]
    arrivals = [
        (rng.choice(purchases)["arrived_at"], rng.choice(accounts)) for _ in range(40)
    ]
    for account, delay in enumerate(
        [0, MICRO, HOUR, HOUR + MICRO, -DAY, -DAY - MICRO] * 4, 100
    ):
        purchase = rng.choice(purchases)
        purchase["uid"] = account
        arrivals.append((purchase["arrived_at"] + timedelta(seconds=delay), account))
    return [
        {
            "seq": seq * 3,
            "arrived_at": arrived_at,
            "id": account,
            "first_name": rng.choice(["Ada", "", None]),
            "last_name": rng.choice(["O'Lo", "Vo", "Vo", 'Vo "V", Jr']),
            "email": rng.choice([f"{account}@x.test", *EMAILS]),
            "gender": "other",
            "ip_address": "192.0.2.1",
            "address": rng.choice(ADDRESSES),
        }
        for seq, (arrived_at, account) in enumerate(
            sorted(arrivals, key=lambda pair: pair[0])
        )
    ]


def _fields(rng: random.Random, topic: str) -> list[str]:
    """Generate a record's fields as strings, occasionally with missing, extra or malformed ones."""
    account = rng.choice([*ACCOUNTS * 8, *INTEGERS, *NOT_INTEGERS])
    time = rng.choice(TIMES * 10 + OTHER_TIMES)
    address = rng.choice(ADDRESSES)
    product = rng.choice(PRODUCTS)
    card = rng.choice(INTEGERS * 20 + NOT_INTEGERS)
    values = {
        "users": [account, "Ada", "", "a@x.test", None, "192.0.2.1", address],
        "purchases": [account, card, address, _random_price(rng), product, time],
    }.get(topic, [account, address, product, time])
    fields = ["null" if value is None else str(value) for value in values]
    return rng.choice(
        [fields] * 20 + [fields[:-1], [*fields, "more"], [*fields, "", ""], [""]]
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    topic_counts = {
        "users": 50,
        "purchases": 300,
        "transportOrders": 150,
        "test": 30,
        "Test": 3,
    }
    for topic, count in topic_counts.items():
        for arrival in _generate_arrivals(rng, count, [0, 0, 300 // count * HOUR]):
            payload = ",".join(_fields(rng, topic)).encode()
            corrupt = payload.replace(
                b"a", rng.choice([b"\xff", b"\xe2\x82", b"\xed\xa0\x80"]), 1
            )
            edge_cases = [
                None,
                b"",
                b",,,",
                corrupt,
                corrupt,
                b"processed:two\r\nlines",
            ]
            rows.append(
                {
                    **arrival,
                    "topic": topic,
                    "payload": rng.choice([payload] * 30 + edge_cases),
                }
            )
    return rows


def _generate_csv_lines(rng: random.Random, topic: str, count: int) -> list[dict]:
    def quote_randomly(field: str) -> str:
        quoted = '"' + field.replace('"', '""') + '"'
        return rng.choice([field] * 150 + [quoted] * 50 + [quoted[:-1], quoted + " "])

    return [
        {
            "seq": seq,
            "file_name": f"{topic}_{seq // 70}.csv",
            "line": ",".join(map(quote_randomly, _fields(rng, topic))),
        }
        for seq in range(1, count)
    ]


def _generate_audit_lines(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        time = rng.choice(TIMES * 4 + OTHER_TIMES)
        product = rng.choice([*PRODUCTS, "a\u2028, }"])
        account = rng.choice([*ACCOUNTS, "+7", "9223372036854775808"])
        record = f'"logTimestamp": "{time}", "day": 8, "uid": {account}, "product": {product}'
        line = f"INFO {{ {record}, }}"
        line = rng.choice(
            [line] * 12 + [f"later {line}", line[:-1], f"{line}\u0085", "", "WARN"]
        )
        rows += [{"worker": rng.choice(["w1", "w2"]), "line": line}] * rng.choice(
            [1, 1, 2]
        )
    return rows


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every table, with each feed's rows in arrival order."""
    rng = random.Random(seed)
    purchases = _purchases(rng)
    line_gaps = [0] * 20 + [5] * 6 + [20, 20, 600, 600, 600 + MICRO, 20 - MICRO]
    averages = {7: 2.0, 1: None, 2: 0.0, 3: float("inf"), 4: -1.0, 8: 1.0, 999: 5.0}
    return {
        "users": _users(rng, purchases),
        "purchases": purchases,
        "averages": [
            {"uid": uid, "average": average} for uid, average in averages.items()
        ],
        "topic_messages": _generate_messages(rng),
        "user_csv": _generate_csv_lines(rng, "users", 60),
        "purchase_csv": _generate_csv_lines(rng, "purchases", 300),
        "name_lines": [
            {**arrival, "line": rng.choice(LINES)}
            for arrival in _generate_arrivals(rng, 300, line_gaps)
        ],
        "course_lines": [
            {"line": ",".join(rng.choices(TOKENS, k=rng.randrange(7)))}
            for _ in range(100)
        ],
        "number_lines": [{"line": line} for line in (INTEGERS + NOT_INTEGERS) * 2],
        "audit_lines": _generate_audit_lines(rng),
    }
