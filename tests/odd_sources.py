"""Small source tables of edge-case rows. All of the data is synthetic,
including the intentionally malformed CSV, XML, JSON and model responses."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

LONG_MAX = 2**63 - 1
NAMES = [
    None,
    "",
    "  ",
    " Ann ",
    "Ann\t",
    "\xa0Bo",
    'O"Neil, Jo',
    "two\nlines",
    "Жанна",
    "x" * 5000,
]
SALARIES = [
    None,
    -5.0,
    0.0,
    2999.99,
    3000.0,
    7000.0,
    25000.0,
    50000.0,
    90000.0,
    130000.5,
    9e6,
]
FLAGS = ["Y", "Y", "Y", "Y", "N", "y", " Y", "", None]
DATE_TEXTS = [
    None,
    "",
    "2020-02-29",
    "2021-02-29",
    "2020-1-5",
    " 2020-01-05",
    "2020-01-05\n",
    "soon",
]
CODES = ["DD_INSERT", "DD_UPDATE", "DD_DELETE"] * 4 + [
    "DD_REJECT",
    "dd_insert",
    " DD_UPDATE",
    "",
    None,
]
CURRENCIES = ["AAA"] * 6 + ["BBB", "CCC", "aaa", "AAA ", "", None, "\U0001f33f", "～"]
AMOUNTS = [
    None,
    *map(Decimal, "0 -0.05 0.25 999.99 1000 3000 7000 7000.01 999999999999.99".split()),
]
CUSTOMERS = [None, -LONG_MAX - 1, LONG_MAX, *range(12), *[1] * 8]
DEPARTMENTS = [None, -1, 0, 10, 10, 10, 20, 30, LONG_MAX]

CSV_LINES = [
    None,
    "",
    " ",
    "emp_id,emp_name,dept_id,gross_sal,tax_rate,active_flg,hire_date",
    "EMP_ID,emp_name,dept_id,gross_sal,tax_rate,active_flg,hire_date",
    "1,Ann,10,100.5,3,Y,2020-01-01",
    '"2","B, ""o""","10","1e3","-.5","",""',
    "3,,,,,,",
    r'4,back\,10,1,1,Y,"slash\"',
    '5,"""",10,1,1,Y,"a\nb"',
    f"{LONG_MAX},x,{-LONG_MAX - 1},+1.,1,Y, padded ",
    f"{LONG_MAX + 1},x,1,1,1,Y,d",
    '6,"' + 'long ""' * 20_000 + '",1,1,1,Y,d',
    ",x,1,1,1,Y,d",
    " 7,x,1,1,1,Y,d",
    "7.0,x,1,1,1,Y,d",
    "7,x,1,NaN,1,Y,d",
    "7,x,1,Infinity,1,Y,d",
    "7,x,1,1e999,1,Y,d",
    "7,x,1,5d,1,Y,d",
    '7,x,1,"1,000",1,Y,d',
    '7,x,"",1,1,Y,d',
    '7,"open,1,1,1,Y,d',
    '7,mid"dle,1,1,1,Y,d',
    '7,"closed"late,1,1,1,Y,d',
    "7,x,1,1,1,Y",
    "7,x,1,1,1,Y,d,",
]

HANDWRITTEN_EXPORTS = [
    None,
    "",
    "  ",
    '<MAPPING NAME="cut"><SOURCE NAME="a"',
    "<MAPPING/><MAPPING/>",
    '<MAPPING NAME="a & b"/>',
    "<NOTHING/>",
    '<MAPPING NAME=""><TARGET NAME=""><TARGETFIELD/></TARGET></MAPPING>',
    '<SOURCE NAME="Root"><WRAP><SOURCEFIELD NAME="Deep"/></WRAP></SOURCE>',
    """<?xml version="1.0" encoding="UTF-8"?>
    <x:EXPORT xmlns:x="urn:example">
      <!-- <SOURCE NAME="commented"/> --><![CDATA[<TARGET NAME="quoted"/>]]>
      <x:MAPPING NAME="first"/><x:MAPPING NAME=" Last &amp; &#233;"/><x:MAPPING/>
      <x:SOURCEFIELD NAME="stray"/>
      <x:TRANSFORMATION NAME="T" TYPE="Filter">
        <x:TABLEATTRIBUTE NAME="Filter Condition" VALUE="a &lt; b"/>
        <x:TABLEATTRIBUTE NAME="" name="Filter Condition"/>
        <x:TABLEATTRIBUTE name="filter condition" VALUE="" value=" kept "/>
        <x:TABLEATTRIBUTE VALUE="nameless"/>
        <x:TRANSFORMFIELD NAME="f" DATATYPE="First" EXPRESSION="" EXPR="" DEFAULTVALUE="0"/>
      </x:TRANSFORMATION>
      <x:SOURCE NAME="t"><x:SOURCEFIELD NAME="F" DATATYPE="second"/></x:SOURCE>
      <x:TARGET NAME="t"/>
      <x:CONNECTOR FROMINSTANCE="t" FROMFIELD="f" TOINSTANCE="T" TOFIELD="F"/>
      <x:CONNECTOR FROMINSTANCE="t" FROMFIELD="f" TOINSTANCE="t"/>
    </x:EXPORT>""",
    '<MAPPING NAME="wide"><SOURCE NAME="w">'
    + "".join(
        f'<SOURCEFIELD NAME="f{i % 700}" DATATYPE="t{i % 3}"/>' for i in range(900)
    )
    + '</SOURCE><TARGET NAME="z"/>'
    + "".join(
        f'<CONNECTOR FROMINSTANCE="w" FROMFIELD="f{i}" TOINSTANCE="{"wz"[i % 50 == 0]}" '
        f'TOFIELD="f{i + 1}"/>'
        for i in range(720)
    )
    + "</MAPPING>",
]

FENCE = "```"
TEXT_PIECES = [
    *[
        FENCE,
        FENCE,
        f"{FENCE}\n",
        f"{FENCE}\n",
        f"{FENCE}`",
        f"{FENCE}sql\r\n",
        f"{FENCE}é\n",
    ],
    *[
        f"{FENCE}python\n",
        f"{FENCE}PySpark\n",
        f"{FENCE}sql\n",
        f"{FENCE}SQL\n",
        f"{FENCE}c++\n",
    ],
    *[
        "\n",
        "\n\n",
        " ",
        "\xa0",
        "\x1f",
        "Pythonic ",
        "mysql ",
        " sql ",
        "sqlite ",
        "İ",
    ],
    *[
        "spark.read ",
        "sparkSession",
        "SparkSession",
        "from PySpark ",
        "ddl",
        "update ",
        "SELECT 1",
    ],
    *[
        "CREATE TABLE t1 ",
        "create or\nreplace  table ",
        "insert\tinto ",
        "MERGE INTO t2 ",
        " ON ",
    ],
    *[
        "emp_id ",
        "when matched ",
        "partitioned by ",
        "partitionBy(",
        ".write",
        "lookup ",
        "tax ",
    ],
]
ISSUE_LIST_PAYLOADS = [
    "[]",
    '[{"type": "a", "msg": " x\\u2192\\"y\\" "}, {}, {"type": null, "msg": null, "line": 1}]',
    '[{"type": 1, "msg": {"b": [1, true, null], "a": "é"}}, {"type": "", "msg": 2.5}]',
    '[{"msg": "one"}, "{\\"msg\\": \\"text\\"}", {"msg": "cut off"}]',
    '[{"msg": "one"}, null, {"msg": "cut off"}]',
    '[[{"msg": "nested"}]]',
    '[{"msg": "first", "msg": "last", "TYPE": "other"}]',
    '[{"msg": "a ] b"}]',
    '[{"msg": "a"},]',
    "[{'msg': 'a'}]",
    '[{"msg": NaN}]',
    '[{"msg": 01}]',
    '[{"msg": "raw\nline"}]',
    '[{"msg": "bad \\x escape"}]',
    '[{"msg": "a"}] [{"msg": "b"}]',
    '[{"msg": "a"}], [{"msg": "b"}]',
    '[{"msg": "a"}]]',
    '[{"msg": "a"}]} [1]',
]
NOTES = [
    None,
    "",
    "MERGE_KEYS=emp_id\nPARTITION_COLUMNS=t1",
    "merge_keys=old\r\n\t Merge_Keys= EMP_ID, ,x=y,emp_id,\rpartition_columns=tax , tax,none",
    "MERGE_KEYS=a\nMERGE_KEYS=\nsee PARTITION_COLUMNS=b",
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for every source table, preserving only the invariants the jobs rely on."""
    rng = random.Random(seed)
    return (
        _generate_staff_tables(rng)
        | _generate_sales_tables(rng)
        | _generate_migration_tables(rng)
    )


def _random_timestamp(rng: random.Random) -> dt.datetime:
    month_end = dt.datetime(2023 + rng.randrange(3), rng.choice([1, 3, 12]), 31)
    return month_end + rng.choice(
        [dt.timedelta(), dt.timedelta(1), dt.timedelta(1, 0, -1)]
    )


def _random_date(rng: random.Random) -> dt.date | None:
    return rng.choice([None, *[_random_timestamp(rng).date()] * 9])


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add duplicates, skewed so that about a third of the result is copies of a single row."""
    rows = rows + rng.sample(rows, 20) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_staff_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_employee(emp_id: int | None) -> dict:
        return {
            "emp_id": emp_id,
            "emp_name": rng.choice(NAMES),
            "dept_id": rng.choice(DEPARTMENTS),
            "gross_sal": rng.choice(SALARIES),
            "tax_rate": rng.choice([None, -1.0, 0.0, 10.0, 100.0, 250.0]),
            "active_flg": rng.choice(FLAGS),
            "hire_date": rng.choice(DATE_TEXTS),
        }

    def make_change(change_id: int) -> dict:
        row = make_employee(rng.choice([None, 7, 7, 7, *rng.sample(range(900), 4)]))
        if rng.random() < 0.5:
            row |= {"dept_id": 10, "gross_sal": None, "active_flg": "Y"}
        ts = _random_timestamp(rng) - dt.timedelta(
            hours=rng.randrange(40) * (change_id % 2)
        )
        metadata = {
            "batch_no": rng.choice([-3, 8]),
            "changed_at": ts,
            "op_code": rng.choice(CODES),
        }
        return row | metadata | {"change_id": change_id}

    departments = [
        (10, " R&D ", 0, 300),
        (20, " R&D ", 200, LONG_MAX),
        (30, None, 9, 3),
        (40, "x", None, 5),
    ]
    slabs = [
        (0.0, 25000.0, 10.0),
        (3000.0, 7000.0, 5.0),
        (25000.0, 1e6, 30.0),
        (5e6, 4e6, 99.0),
    ]
    return {
        "employees": _add_duplicates(
            rng, [make_employee(i) for i in [*range(-2, 700), LONG_MAX]]
        ),
        "employee_changes": [
            make_change(i) for i in rng.sample(range(-50, 5000), 1500)
        ],
        "employee_lines": [
            {"line_id": i, "file_name": "a.csv", "line": line}
            for i, line in enumerate(CSV_LINES)
        ],
        "departments": _rows_to_dicts(
            "dept_id dept_name min_emp_id max_emp_id", departments
        ),
        "tax_slabs": _rows_to_dicts(
            "slab_min slab_max tax_rate", [*slabs, (90000.0, 90000.0, 1.0)]
        ),
    }


def _generate_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    ref_numbers = [None, -LONG_MAX - 1, LONG_MAX, LONG_MAX - 1, *range(0, 60, 5)]

    def make_customer(customer_id: int) -> tuple:
        email = rng.choice([None, "", " A@Example.test ", "É@example.test\t"])
        segment = rng.choice([None, "", "  ", " retail", "Retail", "é"])
        return (
            customer_id,
            rng.choice(NAMES),
            email,
            segment,
            *rng.choices(ref_numbers, k=2),
        )

    def make_payment(tx_id: int) -> tuple:
        tx_ts = rng.choice([None, *[_random_timestamp(rng)] * 9])
        choices = [
            CUSTOMERS,
            DEPARTMENTS,
            ref_numbers,
            CURRENCIES,
            AMOUNTS,
            [None, "", " ", "note"],
        ]
        return tx_id, rng.choice([0, 0, 5]), tx_ts, *map(rng.choice, choices)

    def make_rate_version(rate_id: int) -> tuple:
        eff_end = rng.choice([_random_date(rng), dt.date(9999, 12, 31)])
        return (
            rate_id,
            rng.choice(["AAA", "BBB", ""]),
            _random_date(rng),
            eff_end,
            rng.choice([None, 0.5, 2.0]),
        )

    orders = [
        (
            order_id,
            batch,
            rng.choice(CUSTOMERS),
            _random_date(rng),
            rng.choice(AMOUNTS),
            rng.choice(FLAGS),
        )
        for order_id in [*range(-1, 600), LONG_MAX]
        for batch in rng.sample([2, 10, 11], rng.randint(1, 3))
    ]
    rates = [
        ("AAA", 2.0),
        ("AAA", 2.0),
        ("AAA", None),
        ("CCC", None),
        ("aaa", 3.0),
        (None, 9.0),
    ]
    payments = _rows_to_dicts(
        "tx_id batch_no tx_ts customer_id dept_id ref_no currency amount memo",
        map(make_payment, [*range(-3, 1200), LONG_MAX]),
    )
    return {
        "customer_master": _rows_to_dicts(
            "customer_id customer_name email segment min_ref_no max_ref_no",
            map(make_customer, [LONG_MAX, *range(1, 9), *range(20, 60)]),
        ),
        "order_feed": _add_duplicates(
            rng,
            _rows_to_dicts(
                "order_id batch_no customer_id order_date amount status", orders
            ),
        ),
        "payments": _add_duplicates(rng, payments),
        "rates": _rows_to_dicts("ccy rate", rates),
        "rates_hist": _rows_to_dicts(
            "rate_id ccy eff_start eff_end rate", map(make_rate_version, range(40))
        ),
    }


def _generate_migration_tables(rng: random.Random) -> dict[str, list[dict]]:
    exports = HANDWRITTEN_EXPORTS + [_random_export(rng, i) for i in range(60)]

    def make_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(TEXT_PIECES, k=rng.randrange(25)))] * 9]
        )

    outputs = [
        (
            rng.choice(["draft", "fix", "saved"]),
            rng.choice(NOTES),
            make_text(),
            make_text(),
            make_text(),
        )
        for _ in range(900)
    ]
    for payload in ISSUE_LIST_PAYLOADS:
        review = f"{FENCE}json\n{{}}\n{FENCE} {FENCE}json \n{payload}\xa0{FENCE}"
        outputs.append(
            (
                "review",
                None,
                f'{review} {FENCE}json[{{"msg": "late"}}]{FENCE}',
                None,
                None,
            )
        )
    return {
        "mapping_exports": [
            {"doc_id": i - 3, "exported_at": _random_timestamp(rng), "xml_text": xml}
            for i, xml in enumerate(exports)
        ],
        "model_outputs": _rows_to_dicts(
            "output_id doc_id attempt stage intended_logic response py_file sql_file",
            (
                (i, rng.choice([None, 999, *range(-3, 70)]), rng.randint(1, 4), *row)
                for i, row in enumerate(outputs)
            ),
        ),
    }


def _random_export(rng: random.Random, index: int) -> str:
    def make_element(tag: str, body: str = "", **choices: list) -> str:
        attrs = {
            name: rng.choice([None, "", *values * 3])
            for name, values in choices.items()
        }
        attrs_xml = "".join(
            f' {name}="{value}"' for name, value in attrs.items() if value is not None
        )
        return f"<{tag}{attrs_xml}>{body}</{tag}>"

    def make_elements(
        tag: str, max_count: int, make_body=lambda: "", **choices: list
    ) -> list[str]:
        return [
            make_element(tag, make_body(), **choices)
            for _ in range(rng.randint(0, max_count))
        ]

    fields = ["emp_id", "EMP_ID", "tax", " tax"]

    def make_fields(tag: str, **extra_attrs: list) -> str:
        type_attrs = {
            "DATATYPE": ["int", "INT", "text"],
            "PRECISION": ["9"],
            "SCALE": ["0", "2"],
        }
        return "".join(make_elements(tag, 4, NAME=fields, **type_attrs, **extra_attrs))

    def make_transform_body() -> str:
        names = ["Join Condition", "join condition", "LKP group", "Other"]
        table_attrs = make_elements(
            "TABLEATTRIBUTE", 3, NAME=names, VALUE=["v"], value=["w"]
        )
        return make_fields("TRANSFORMFIELD", EXPR=["sum(x)"]) + "".join(table_attrs)

    sources = [f"t{index - offset}" for offset in (1, 2, 3)] + ["Calendar"]
    targets = [f"T{index}", f"t{index}", f"t{index - 2}"]
    transform_types = [
        "Filter",
        "Joiner left",
        "outer join RIGHT",
        "Lookup",
        "Aggregator",
        "Router",
        "Update",
    ]
    endpoint = {"INSTANCE": [sources[0], targets[0], "exp_a"], "FIELD": fields[:3]}
    children = [
        *make_elements("SOURCE", 3, lambda: make_fields("SOURCEFIELD"), NAME=sources),
        *make_elements("TARGET", 2, lambda: make_fields("TARGETFIELD"), NAME=targets),
        *make_elements(
            "TRANSFORMATION",
            4,
            make_transform_body,
            NAME=["EXP_A", "lookup"],
            TYPE=transform_types,
        ),
        *make_elements(
            "CONNECTOR",
            14,
            **{
                side + attr: endpoint[attr]
                for side in ("FROM", "TO")
                for attr in endpoint
            },
        ),
    ]
    rng.shuffle(children)
    return make_element("MAPPING", "".join(children), NAME=["m", "M", "n"])


def _rows_to_dicts(column_names: str, rows) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]
