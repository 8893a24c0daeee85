"""Generate small synthetic input tables with a high proportion of edge cases.

Values are sampled from short lists to produce duplicate keys, tied timestamps, and intervals that
fall exactly on rule thresholds or one microsecond to either side. The data is skewed, with one hot
key each for orders, customers and datasets.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from tallygate.rules import AMOUNT_METRIC, COUNT_METRIC, FEEDS, MISSING_ORDER
from tallygate.sources.inputs import INPUT_SCHEMAS
from tests.support import parse_utc

SCHEMAS = {
    **INPUT_SCHEMAS,
    "account_orders": """
        order_id bigint, customer_id bigint, order_ts timestamp, status string,
        amount decimal(18,2)""",
    "account_payments": """
        payment_id bigint, order_id bigint, customer_id bigint, paid_ts timestamp, status string,
        amount decimal(18,2)""",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "customer": "c_custkey bigint, c_nationkey int",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "part": "p_partkey bigint",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(28,2)": pa.decimal128(28, 2),
}

TICK = timedelta(microseconds=1)
NOW = parse_utc("2025-01-15")
DAYS = [
    "2024-02-29",
    "2024-03-10",
    "2024-06-30",
    "2024-10-01",
    "2024-11-03",
    "2024-12-01",
]
MINUTES = [0, 0, 10, 20, 30, 60, 70, 120, 300, 1110, 1440]
DELAY_HOURS = [0, 0, 1, 1, -2, 24, 48, 72, 2400]
AMOUNTS = ["5", "5.00", "10", "10", "15.0", "20"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0.00",
    "-5",
    " +010.50 ",
    "7.",
    ".5",
    "9999999999999999.99",
]
INVALID_AMOUNTS = [" ", ".", "1.005", "1e2", "NaN", "1,5", "5\n", "٥", "1" * 17]
EDGE_CASE_STATUSES = [None, "", " paid", "PAID ", "payé", "pending"]
EDGE_CASE_IDS = [None, "", " ", "o7", "O8 ", " o9", "É1", "é1", "O\U0001f600"]
MISMATCH_TYPES = [MISSING_ORDER, MISSING_ORDER.upper()]
RUN_STATUSES = [
    "SUCCESS",
    "SUCCESS",
    "FAIL",
    "FAIL",
    "FAIL",
    "ERROR",
    "RUNNING",
    "fail",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, rate=0.12):
        return self.choice(edge_cases if self.random() < rate else common_values)

    def instant(self):
        timestamp = parse_utc(self.choice(DAYS)) + timedelta(
            minutes=self.choice(MINUTES)
        )
        return timestamp + self.mostly([0], [-1, 1]) * TICK

    def near_now(self):
        days = self.choice([-7, -1, 0, 7, 30])
        return NOW + timedelta(days=days) + self.choice([-1, 0, 1]) * TICK

    def record(self, key, foreign_key, other_status, sign=""):
        event_ts = self.instant()
        status = self.mostly(["PAID", "PAID", "paid", other_status], EDGE_CASE_STATUSES)
        common_amounts = (
            [sign + amount for amount in AMOUNTS] if status == other_status else AMOUNTS
        )
        amount = self.mostly(common_amounts, EDGE_CASE_AMOUNTS + INVALID_AMOUNTS, 0.2)
        load_ts = event_ts + timedelta(hours=self.choice(DELAY_HOURS))
        return (
            key,
            foreign_key,
            self.mostly([event_ts], [None], 0.01),
            status,
            amount,
            load_ts,
        )

    def with_redeliveries(self, records):
        duplicates = [
            (*record[:5], self.instant())
            for record in self.sample(records, len(records) // 15)
        ]
        return self.sample(
            records + duplicates + duplicates[:5], len(records) + len(duplicates) + 5
        )

    def verdict(self):
        flags = [self.choice([True, False, None]) for _ in range(2)]
        counts = [self.choice([0, 3, None]) for _ in range(3)]
        return (*flags, *counts[:2], self.choice([None, "two\nlines"]), counts[2])


def _generate_order_id(draw, count):
    return draw.mostly(
        [draw.mostly([f"O{draw.randrange(count)}"], EDGE_CASE_IDS)], ["STANDING"], 0.3
    )


def _generate_feed_tables(draw):
    customers = ["GUEST", "GUEST", "C1", "C2", "c2", "C3"]
    orders = [
        draw.record(
            _generate_order_id(draw, 300),
            draw.mostly(customers, [None, ""]),
            "CANCELLED",
        )
        for _ in range(700)
    ]
    payments = [
        draw.record(
            draw.mostly([f"P{n}"], [None, "", "P1"]),
            _generate_order_id(draw, 380),
            "REFUND",
            "-",
        )
        for n in range(700)
    ]
    for order_index in range(30):
        first_paid_ts = draw.instant()
        for installment, delay in enumerate([0, draw.choice([0, 10, 60])]):
            paid_ts = first_paid_ts + timedelta(minutes=delay)
            payments.append(
                (
                    f"I{order_index}-{installment}",
                    f"WRONG{order_index}",
                    paid_ts,
                    "PAID",
                    "5",
                    paid_ts,
                )
            )
    reviews = [
        (
            n,
            f"P{draw.randrange(700)}",
            f"O{draw.randrange(300)}",
            decision,
            draw.instant(),
        )
        for n, decision in enumerate(draw.choices([True, False, None], k=150))
    ]
    return {
        "orders_raw": draw.with_redeliveries(orders),
        "payments_raw": draw.with_redeliveries(payments),
        "match_reviews": reviews,
    }


def _generate_exception_tables(draw):
    keys = list(product(MISMATCH_TYPES, [f"P{n}" for n in range(700)]))
    registry = [
        (
            *key,
            draw.near_now(),
            f"T{draw.randrange(60)}",
            draw.choice(["", "late"]),
            draw.instant(),
        )
        for key in draw.sample(keys, 600)
    ]
    requests = [
        (
            request_id,
            draw.mostly(MISMATCH_TYPES, [None, ""]),
            draw.mostly([f"P{draw.randrange(120)}"], [None, ""]),
            draw.choice([None, draw.near_now()]),
            draw.mostly([f"R{request_id}"], [None, ""]),
            draw.mostly(["renewed"], [None, ""]),
            draw.choice([draw.instant(), NOW - timedelta(days=7), NOW]),
        )
        for request_id in draw.sample(range(400), 400)
    ]
    return {
        "recon_exceptions": registry,
        "exception_requests": requests + requests[:20],
    }


def _generate_history_tables(draw):
    def sample_dataset():
        return draw.choice(["busy", "busy", "busy", "quiet", "Quiet", ""])

    def sample_version():
        return draw.choice([None, "v1", "v2", "v3"])

    def sample_metrics():
        a = Decimal(draw.choice([0, 5]))
        b = Decimal(draw.choice([0, 5]))
        return (
            a,
            b,
            a - b,
            draw.choice([None, 0.25]),
            draw.random() < 0.5,
            draw.instant(),
        )

    def sample_keys(*domains):
        return [key for key in product(run_ids, *domains) if draw.random() < 0.55]

    run_ids = [f"r{n}" for n in range(80)]
    runs = [
        (
            run_id,
            sample_dataset(),
            sample_version(),
            draw.near_now(),
            None,
            draw.mostly(RUN_STATUSES, [None]),
        )
        + draw.verdict()
        for run_id in run_ids[:60]
    ]
    updates = [
        (
            update_id,
            draw.choice(run_ids),
            draw.near_now(),
            sample_dataset(),
            sample_version(),
            status,
        )
        + draw.verdict()
        for update_id, status in enumerate(
            draw.choices(["RUNNING"] * 5 + RUN_STATUSES, k=160)
        )
    ]
    suppressions = [(None, None, None), (False, None, None), (True, "T1", NOW)]
    return {
        "run_audit": runs,
        "run_updates": updates + updates[:10],
        "past_tests": [
            (*key, draw.random() < 0.7, "", draw.instant())
            for key in sample_keys("abB")
        ],
        "past_metrics": [
            key + sample_metrics()
            for key in sample_keys(
                [date(2024, 1, 1), date(2024, 1, 2)], [AMOUNT_METRIC, COUNT_METRIC]
            )
        ],
        "past_mismatches": [
            (*key, "", draw.instant(), *draw.choice(suppressions))
            for key in sample_keys(MISMATCH_TYPES, ["P1", "P2", "p2", ""])
        ],
    }


def _generate_csv_lines(draw, feed, first_id, fault):
    def format_field(text):
        needs_quotes = "," in text or '"' in text or draw.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    columns = draw.sample([*feed.columns, "memo", "status"], 7)
    header = [
        name.title() if fault == "header" and name == "amount" else name
        for name in columns
    ]
    lines = [",".join(map(format_field, header))]
    for record_id in range(first_id, first_id + (0 if fault == "no records" else 25)):
        order_id = draw.mostly([f"O{draw.randrange(40)}"], ["", " O1", 'O,"2"', "Ö3"])
        ts_suffix = draw.choice(["", "Z", "+07:00", "-15:59", ".5Z", ".123456+00:30 "])
        timestamp = f"2024-03-1{draw.randrange(3)}{draw.choice('T ')}{draw.randrange(24):02}:30:00{ts_suffix}"
        invalid_timestamps = [
            "",
            "2024-02-30T10:00:00",
            "2024-03-10",
            "2024-03-10T24:00:00",
            timestamp + "x",
        ]
        values = {
            "payment_id": draw.mostly(
                [f"P{record_id}"], ["P0" if fault == "repeat" else ""]
            ),
            "order_id": order_id,
            "customer_id": draw.choice(["C1", ""]),
            feed.time: draw.mostly(
                [timestamp], invalid_timestamps, 0.2 if fault == "time" else 0
            ),
            "amount": draw.mostly(
                AMOUNTS, ["1,5"] if fault == "amount" else EDGE_CASE_AMOUNTS[1:]
            ),
            "memo": draw.choice(["", 'says "hi", twice', ","]),
        }
        statuses = [
            "PAID",
            "paid",
            "paid",
            feed.accepted_statuses[1],
            "x" if fault else "PAID",
        ]
        fields = [
            format_field(values.get(name, draw.choice(statuses))) for name in columns
        ]
        ragged_rows = (
            [fields[: draw.randrange(1, 7)]]
            if fault == "short"
            else [fields + ["more"], []]
        )
        lines.append(",".join(draw.mostly([fields], ragged_rows)))
    return lines


def _generate_feed_lines(draw):
    faults = ["", "status", "no records", "header", "time", "repeat", "amount", "short"]
    files = [
        (f"set/{fault}*", feed.name, _generate_csv_lines(draw, feed, 100 * part, fault))
        for fault, feed, part in product(faults, FEEDS, range(2))
    ]
    files += [
        ("one feed", *files[0][1:]),
        ("one feed", "Payments", ["x"]),
        ("", "notes", ["x"]),
    ]
    lines = [
        (file_id, 3 * line_index - 4, data_dir, feed, text)
        for file_id, (data_dir, feed, file_lines) in enumerate(files)
        for line_index, text in enumerate(file_lines)
    ]
    # A byte order mark (BOM) archived as text becomes part of the first column name.
    for file_id, feed in enumerate(FEEDS, 9000):
        file_lines = [
            "\ufeff" + ",".join(feed.columns),
            "M1,M2,2024-05-06T09:00:00Z,PAID,1",
        ]
        lines += [
            (file_id, n, "marked", feed.name, text) for n, text in enumerate(file_lines)
        ]
    return {"feed_lines": draw.sample(lines, len(lines))}


def _generate_sales_tables(draw):
    def sample_foreign_key(count):
        return draw.mostly([draw.randrange(count + 2)], [None])

    def sample_price():
        edge_cases = [
            None,
            float("nan"),
            float("inf"),
            1e16,
            -9.9e15,
            1.005,
            -2.675,
            0.0,
        ]
        return draw.mostly([50.0, 50.5, 100.0], edge_cases, 0.3)

    return {
        "lineitem": [
            (
                draw.randrange(45),
                sample_foreign_key(30),
                sample_foreign_key(5),
                sample_price(),
            )
            for _ in range(80)
        ],
        "orders": [(key, sample_foreign_key(9), sample_price()) for key in range(40)],
        "customer": [(key, sample_foreign_key(4)) for key in range(9)],
        "supplier": [(key, sample_foreign_key(4)) for key in range(5)],
        "part": [(key,) for key in range(30)],
        "nation": [(key, key % 2) for key in range(4)],
        "region": [(key,) for key in range(3)],
    }


def _generate_account_tables(draw):
    def sample_transaction(other_status):
        customer_id = draw.mostly([0] * 10 + list(range(20)), [None])
        event_ts = draw.near_now() - timedelta(days=draw.choice([0, 30, 60, 90, 200]))
        status = draw.mostly(["PAID"] * 4 + [other_status], EDGE_CASE_STATUSES)
        common_amounts = [
            ("-" if status == "REFUND" else "") + amount for amount in AMOUNTS
        ]
        amount = draw.mostly(
            common_amounts, [None, "0", "-5", "9999999999999999.99"], 0.05
        )
        return (
            customer_id,
            draw.mostly([event_ts], [None], 0.03),
            status,
            amount and Decimal(amount),
        )

    order_ids = [None, 999, *[0] * 100, *range(400)]
    payments = [
        (payment_id, draw.choice(order_ids), *sample_transaction("REFUND"))
        for payment_id in range(300)
    ]
    orders = [(order_id, *sample_transaction("CANCELLED")) for order_id in range(400)]
    return {"account_orders": orders, "account_payments": payments}


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    draw = _RandomDataGenerator(seed)
    generators = (
        _generate_feed_tables,
        _generate_exception_tables,
        _generate_history_tables,
        _generate_feed_lines,
        _generate_sales_tables,
        _generate_account_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(draw).items()
    }


def write_tables(data_dir, rows_by_table):
    """Write every input table as Parquet. Tables missing from rows_by_table are written empty."""
    for name, ddl in SCHEMAS.items():
        tokens = ddl.split()
        types = [ARROW_TYPES[token.rstrip(",")] for token in tokens[1::2]]
        schema = pa.schema(zip(tokens[::2], types, strict=True))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
