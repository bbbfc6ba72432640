"""Generate a small source dataset with a high rate of edge cases.

All data is synthetic, including the deliberately malformed files and payloads. IDs are drawn from small
pools with one hot key, so they collide and are deleted and reinserted. Timestamps tie and fall exactly
on the boundaries that the jobs use. Nullable values are often null, and rows are duplicated.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.by_hand import get_contract_columns
from tests.support.tables import Rows, at, get_column_types
from tillhouse.entities import ENTITIES, ENTITY_NAMES, Entity
from tillhouse.functions.casts import SPARK_TYPES

BOUNDARY_TIMESTAMPS = [
    at(day)
    for day in (
        "2025-05-01",
        "2026-01-01",
        "2026-03-01",
        "2026-03-02",
        "2026-03-25",
        "2026-04-01",
    )
]
BUCKETS = ["north", "north", "south", "wést end"]
POOL_SIZES = {
    "customer_id": 60,
    "referral_source_id": 70,
    "product_id": 20,
    "order_id": 260,
    "order_item_id": 500,
}
CATEGORICAL_VALUES = {
    "customer_tier": ["gold", "gold", "GOLD", "silver", "silver ", ""],
    "country": ["Ostmark", "Ostmark", "Vélm", "", "ostmark"],
    "category": ["Toys", "Toys", "Books", "toys", ""],
    "order_status": ["completed", "completed", "Completed", "completed ", "refunded"],
    "tags": ["a|b", " A |a||b ", "|", "", "Éte|éte", "x\ty|\tb"],
    "_delta_type": [
        "INSERT",
        "UPDATE",
        "UPDATE",
        "UPDATE",
        "DELETE",
        "delete",
        "DELETE ",
    ],
}
EDGE_CASE_VALUES = {
    "STRING": [
        " ",
        '"a,b"',
        '"say ""hi"""',
        '"x"y"z',
        'in"side',
        "back\\slash",
        "a\rb",
        '""',
        "😀",
        "null",
    ],
    "INTEGER": [
        " 7 ",
        "+3",
        "007",
        "3.0",
        "1e3",
        "9223372036854775808",
        "\t4",
        "٣",
        "N/A",
        '"1,000"',
        "-",
        " ",
    ],
    "FLOAT": [
        "1.",
        ".5",
        "1e2",
        "-1.5E+1",
        " 2.5 ",
        "NaN",
        "Infinity",
        "1e999",
        "1.5d",
        "0x10",
        ".",
        '"12,50"',
        "\t",
    ],
    "BOOLEAN": ["TRUE", " fAlSe ", "t", "yes", "1", "falſe"],
    "DATE": [
        " 2024-02-29",
        "2026-02-30",
        "2026-1-5",
        "05/01/2026",
        "2026",
        "2026-01-05 10:00:00",
        "0000-01-01",
    ],
    "TIMESTAMP": [
        *(
            "2026-01-05",
            "2026-01-05T23:30:00-02:00",
            "2026-01-05 10:00:00.123456Z",
            "2026-01-05 10:00",
        ),
        *(
            "2026-01-05 25:00:00",
            "2026-01-05 10:00:00.1234567",
            "2026-01-05 10:00:00 UTC",
            "2026-01-05T",
            "now",
        ),
    ],
}
MALFORMED_LINES = ["", " ", "short,line", '"never closed,a,b', '" ",\t']
EDGE_CASE_FILENAMES = [
    *(
        "ORDERS_20260404.csv",
        "orders_20260404",
        "orders_20260404.csv.csv",
        "ord.csvers_20260404.csv",
    ),
    *(
        "orders_20260404.CSV",
        "orders_20260230.csv",
        "orders_00000101.csv",
        " orders_20260404.csv",
    ),
    *(
        "orders_20260404.csv\n",
        "orders_delta_20260404.csv",
        "returns_20260404.csv",
        "orderſ_20260404.csv",
    ),
    *(
        "Batch_12345_orders_delta.csv",
        "batch_0_orders_delta.csv",
        "batch__orders_delta.csv",
        "übersicht.csv",
    ),
    *("batch_٣_orders_delta.csv", "2026-04-04.csv", "_hidden.csv", "100% [new].csv.gz"),
]


def contracts() -> Rows:
    """Build the column contracts. Version 1 matches the history schemas; version 2 adds one column per entity."""
    contract_types = {spark_type: name for name, spark_type in SPARK_TYPES.items()}
    rows = []
    for entity in ENTITIES:
        columns = list(get_column_types(entity.history_source).items())[:-4]
        for version, version_columns in (
            (1, columns),
            (2, [*columns[:-3], ("note", "string"), *columns[-3:]]),
        ):
            rows += [
                dict(
                    contract_version=version,
                    entity_type=entity.name,
                    ordinal=ordinal,
                    column_name=name,
                )
                | dict(
                    data_type=contract_types[spark_type],
                    is_nullable=ordinal > 2,
                    is_delta=name.startswith("_"),
                )
                for ordinal, (name, spark_type) in enumerate(version_columns, 1)
            ]
    return rows


def make_csv(entity: str, load_type: str, *records: dict, version: int = 1) -> str:
    """Return well-formed CSV text with a header and one line per record."""
    header = [
        column["column_name"]
        for column in get_contract_columns(contracts(), entity, load_type, version)
    ]
    rows = [
        header,
        *([str(record.get(name, "")) for name in header] for record in records),
    ]
    return "".join(",".join(row) + "\n" for row in rows)


def make_validated_path(
    bucket: str, entity: str, load_type: str, day: date | str, suffix: object
) -> str:
    return f"{bucket}/validated/load_type={load_type}/entity_type={entity}/date={day}/{entity}_{suffix}.csv"


class EdgeCaseSourceGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.contracts = contracts()

    def tables(self) -> dict[str, Rows]:
        validated_files = [self.validated_file(index) for index in range(48)]
        histories = {
            entity.history_source: self.history(entity, validated_files)
            for entity in ENTITIES
        }
        inbox = self.inbox()
        loaded_paths = sorted(
            {row["_source_file"] for rows in histories.values() for row in rows}
        )
        return {
            "column_contracts": self.contracts,
            "inbox_files": inbox,
            "upload_events": self.with_repeats(self.notices(inbox)),
            "validated_files": validated_files,
            **histories,
            **self.logs(
                loaded_paths[::9]
                + [file["source_file"] for file in validated_files[:20]]
            ),
        }

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def with_repeats(self, rows: Rows) -> Rows:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def instant(self) -> datetime:
        offsets = [
            timedelta(0),
            timedelta(microseconds=-1),
            timedelta(minutes=self.random.randrange(50)),
        ]
        offsets += [
            timedelta(days=-self.random.randrange(span), hours=self.random.randrange(9))
            for span in (15, 99)
        ]
        return self.pick(BOUNDARY_TIMESTAMPS) + self.pick(offsets)

    def value(self, column_name: str, data_type: str):
        if column_name in POOL_SIZES:
            number = self.pick(
                [
                    0,
                    self.random.randrange(POOL_SIZES[column_name]),
                    self.random.randrange(POOL_SIZES[column_name]),
                ]
            )
            return "" if number == 1 else f"id-{number}"
        if column_name in CATEGORICAL_VALUES:
            return self.pick(CATEGORICAL_VALUES[column_name])
        choices = {
            "STRING": ["plain", "Zoë"],
            "INTEGER": [-2, 0, 1, 1, 2, 19, 20, 500],
            "FLOAT": [-4.5, 0.0, 0.1, 9.99, 9.99, 250.0, 1234.56],
            "BOOLEAN": [True, False],
            "DATE": [
                date(1950, 2, 28),
                date(2008, 4, 1),
                date(2008, 4, 2),
                date(2030, 1, 1),
            ],
            "TIMESTAMP": [self.instant()],
        }
        return self.pick(choices[data_type])

    def history(self, entity: Entity, validated_files: Rows) -> Rows:
        loaded_paths = [
            file["source_file"]
            for file in validated_files[:12]
            if f"={entity.name}/" in file["source_file"]
        ]
        older_paths = [
            make_validated_path(
                self.pick(BUCKETS),
                entity.name,
                self.pick(["full", "delta", "delta"]),
                "2025-01-01",
                n,
            )
            for n in range(150)
        ]
        rows = []
        for path in loaded_paths + older_paths:
            load_type = "full" if "=full/" in path else "delta"
            columns = get_contract_columns(self.contracts, entity.name, load_type)
            records = [
                {
                    c["column_name"]: self.maybe(
                        self.value(c["column_name"], c["data_type"])
                    )
                    for c in columns
                }
                | {
                    "load_type": load_type,
                    "_source_file": path,
                    "_source_row": row_number,
                }
                for row_number in range(1, self.random.randint(2, 7))
            ]
            load_times = sorted(
                {self.instant() for _ in range(self.pick([1, 1, 1, 2]))}
            )
            rows += [
                record | {"_loaded_at": loaded_at}
                for loaded_at in load_times
                for record in records
            ]
        return self.with_repeats(rows)

    def text(
        self, entity: str, load_type: str, share_odd_lines: float, version: int = 1
    ) -> str:
        columns = get_contract_columns(self.contracts, entity, load_type, version)

        def make_field(column: dict) -> str:
            valid_value = str(self.value(column["column_name"], column["data_type"]))
            return self.random.choices(
                [valid_value, "", self.pick(EDGE_CASE_VALUES[column["data_type"]])],
                [12, 1, 2],
            )[0]

        def make_line() -> str:
            if self.random.random() >= share_odd_lines:
                return ",".join(map(make_field, columns))
            return self.pick(
                [
                    *MALFORMED_LINES,
                    *(",".join([empty] * len(columns)) for empty in ("", '""', " ")),
                ]
            )

        newline = self.pick(["\n", "\n", "\r\n"])
        body = [make_line() for _ in range(self.pick([0, 1, 2, 5, 14]))]
        return newline.join(
            [",".join(column["column_name"] for column in columns), *body]
        ) + self.pick([newline, ""])

    def validated_file(self, index: int) -> dict:
        entity = ENTITY_NAMES[index % 4]
        load_type = self.pick(["full", "delta", "delta"])
        path = make_validated_path(
            self.pick(BUCKETS),
            entity,
            load_type,
            self.pick(["2026-04-01", "2026-04-02"]),
            index,
        )
        content = (
            "" if index == 47 else self.text(entity, load_type, share_odd_lines=0.2)
        )
        return {
            "source_file": path,
            "validated_at": self.pick([self.instant(), at("2026-04-02")]),
            "content": content,
        }

    def inbox(self) -> Rows:
        mutations = [
            lambda raw: b"",
            lambda raw: b" \t\r\n\n",
            lambda raw: b"\xef\xbb\xbf",
            lambda raw: b"\xef\xbb\xbf" + raw,
            lambda raw: b"\n" + raw,
            lambda raw: raw + b"\n\n",
            lambda raw: raw + b"\r",
            lambda raw: raw + b"\xf0",
            lambda raw: raw.replace(b"\n", b"\xe9\n"),
            lambda raw: self.random.randbytes(200),
            lambda raw: raw.replace(b",", self.pick([b"|", b";", b"\t"])),
            lambda raw: b"a|b;c\n1",
            lambda raw: b"extra,extra," + raw,
            lambda raw: raw.partition(b",")[2],
            lambda raw: raw.partition(b",")[0] + b"," + raw,
            lambda raw: raw[:3].upper() + raw[3:],
            lambda raw: b'"' + raw.replace(b",", b' ", ', 1),
            lambda raw: b"\t" + raw,
            lambda raw: b"\n " + raw.partition(b"\n")[0] + b"\n \n",
        ]
        files = [
            (
                name,
                self.text("orders", "delta" if "delta" in name else "full", 0).encode(),
            )
            for name in EDGE_CASE_FILENAMES
        ]
        for mutate in mutations * 2 + [bytes] * 90:
            entity, load_type, number = (
                self.pick(ENTITY_NAMES),
                self.pick(["full", "delta"]),
                self.random.randint(1, 6),
            )
            name = (
                f"{entity}_2026040{number}.csv"
                if load_type == "full"
                else f"batch_{number}_{entity}_delta.csv"
            )
            text = self.text(
                entity,
                load_type,
                self.pick([0, 0, 0, 0.3]),
                version=self.pick([1] * 7 + [2]),
            )
            files.append((name, mutate(text.encode())))
        return [
            dict(
                file_id=number * 2**32 - 7,
                bucket_name=self.pick(BUCKETS),
                filename=name,
                content=content,
            )
            | dict(arrived_at=self.pick([at("2026-04-04 23:59:59"), at("2026-04-05")]))
            | dict(
                size_bytes=self.pick(
                    [len(content)] * 30 + [0, 524_288_000, 524_288_001]
                )
            )
            for number, (name, content) in enumerate(files)
        ]

    def notices(self, inbox: Rows) -> Rows:
        def make_payload(file: dict) -> str | None:
            event = dict(
                bucket=file["bucket_name"],
                name=f"inbox/{file['filename']}",
                size=str(file["size_bytes"]),
            )
            event |= dict(
                timeCreated="2026-04-04T10:00:00Z",
                eventType="OBJECT_FINALIZE",
                extra={"a": [1, "}"]},
            )
            overrides = [
                {"bucket": None},
                {"name": "Inbox/x"},
                {"name": "inbox/"},
                {"eventType": "object_finalize"},
            ]
            overrides += [
                {"size": "1.0"},
                {"size": " 5 "},
                {"timeCreated": "?"},
                {"name": "inbox/orders_20250101.csv"},
            ]
            text = json.dumps(event | self.pick([{}] * 16 + overrides))
            return self.pick(
                [text] * 30
                + [
                    None,
                    "",
                    text[:-1],
                    text[:-6],
                    text + "}",
                    f"[{text}]",
                    f"{text},{text}",
                ]
            )

        uploads = self.random.choices(inbox, k=130) + [inbox[0]] * 40
        return [
            dict(message_id=n, publish_time=self.instant(), payload=make_payload(f))
            for n, f in enumerate(uploads)
        ]

    def logs(self, source_files: list[str]) -> dict[str, Rows]:
        pick, maybe_null = self.pick, self.maybe
        entities = [*ENTITY_NAMES, "Orders", "returns"]
        validations = [
            dict(
                validation_id=f"validation_{n * 3:08x}",
                task_id=f"task-{n % 37}",
                bucket_name=pick(BUCKETS),
            )
            | dict(
                filename=f"file-{n % 50}.csv", entity_type=maybe_null(pick(entities))
            )
            | dict(
                validation_timestamp=self.instant(),
                load_type=maybe_null(pick(["delta", "delta", "full"])),
            )
            | dict(expected_value=maybe_null("a"), actual_value=maybe_null("b"))
            | dict(
                validation_status=pick(["PASS", "PASS", "PASS", "FAIL", "FAIL", "pass"])
            )
            | dict(
                failed_check=maybe_null(
                    pick(["data_format", "column_count", "Empty"]), 0.3
                )
            )
            | dict(
                file_size_bytes=maybe_null(pick([0, 100, 101, 200, 5000])),
                processing_time_ms=maybe_null(pick([0, 7, 900])),
            )
            for n in range(360)
        ]
        routing_attempts = [
            dict(
                validation_id=pick(validations[:60])["validation_id"],
                routed_at=at("2026-01-01") + timedelta(hours=n),
            )
            | dict(
                task_id=f"task-{n % 9}",
                source_path="inbox/x",
                destination_path=maybe_null(f"to/{n}", 0.3),
            )
            | dict(
                routing_type=pick(["passed", "failed", "error"]),
                success=pick([True, False]),
                duration_ms=n % 5,
            )
            for n in range(120)
        ]
        runs = []
        for n in range(300):
            validation = pick([validations[0], pick(validations), pick(validations)])
            completed_at = validation["validation_timestamp"] + timedelta(
                seconds=pick([-5, 12.25, 299.999999, 300, 4000])
            )
            runs.append(
                dict(
                    run_id=n,
                    job_name=f"job-{n % 3}",
                    entity_type=pick(entities),
                    started_at=self.instant(),
                )
                | dict(
                    load_type=pick(["delta", "delta", "full"]),
                    validation_id=maybe_null(validation["validation_id"]),
                )
                | dict(
                    source_file=maybe_null(pick(source_files)),
                    rows_processed=n % 4,
                    bytes_processed=n * 2**33,
                )
                | dict(
                    duration_seconds=pick([0.0, 1.5, 33.3]),
                    completed_at=maybe_null(completed_at),
                )
                | dict(
                    status=pick(["SUCCESS", "SUCCESS", "PARTIAL", "FAILED", "success"])
                )
            )
        assertion_names = [
            "assert_referential_integrity_orders",
            "assert_no_null_order_ids",
        ]
        assertion_names += ["Assert_no_null_x", "assertXnoXnull"]
        failures = [
            dict(
                assertion_id=n,
                assertion_name=pick(assertion_names),
                entity_type=pick(entities),
                total_row_count=999,
            )
            | dict(failed_row_count=pick([1, 100, 101]), execution_time=self.instant())
            | dict(run_id=maybe_null(pick([0, self.random.randrange(320)])))
            for n in range(140)
        ]
        logs = {
            "validation_log": validations,
            "routing_log": routing_attempts,
            "ingestion_log": runs,
            "quality_failures": failures,
        }
        return {name: self.with_repeats(rows) for name, rows in logs.items()}
