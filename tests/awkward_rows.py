"""Add edge-case rows to real tables. All added rows, including corrupted text, are synthetic."""

import shutil
from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_FINITE_VALUES = [None, nan, inf, -inf]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    'a"b',
    '"',
    "a,b",
    "a\\",
    "a\nb",
    "\U0001d518",
    "Ａ",
    "é",
]
LISTING_LINE = "7,Brand,Model,auto,red,1000,2010,gas,False,spark,1.6,van,TRUE,used,fwd,false,1,2,3,4.5"

# Edge-case values by table and column. Each is injected into an otherwise valid row.
EDGE_CASE_VALUES = {
    "fund_prices": {
        "price_date": [
            None,
            "",
            "2021-02-29",
            "2021-10-1",
            "2021-10-05\n",
            "0000-01-01",
        ]
        + [
            "２０２１-10-05",
            "2021-10-01",
            "2021-11-01",
            "2021-11-02",
            "1500-03-01",
            "9999-12-31",
        ],
        "fund_symbol": [None, *EDGE_CASE_TEXTS],
        "close_price": [*NON_FINITE_VALUES, -5.0, 0.0, 1e9],
        "open_price": NON_FINITE_VALUES,
        "volume": [None, -1, 2**53],
    },
    "passengers": {
        "full_name": [
            *EDGE_CASE_TEXTS,
            " padded ",
            "#hash",
            "x" * 50_000,
            '""',
            "\\N",
            'a\\"b',
            "\t",
        ],
        "sex": EDGE_CASE_TEXTS,
        "cabin": EDGE_CASE_TEXTS,
        "embarked": EDGE_CASE_TEXTS,
        "age": [*NON_FINITE_VALUES, 0.1 + 0.2, 1e-300],
        "fare": [*NON_FINITE_VALUES, -3.0],
    },
    "market_days": {"outlook": [None, *EDGE_CASE_TEXTS], "decision": [None, "", "yes"]},
    "subscribers": {
        "total_charges": [
            " 12 ",
            "-3.5",
            "1e3",
            ".5",
            "5.",
            "+5",
            "\t5",
            "5\n",
            "NaN",
            "9" * 400,
        ],
        "monthly_charges": NON_FINITE_VALUES,
        "tenure": [None],
        "gender": [None, *EDGE_CASE_TEXTS],
        "churn": [None, "", "YES"],
    },
    "flowers": {
        "petal_width": [*NON_FINITE_VALUES, -0.0, 0.0, 1e300],
        "species_code": [None, -1, 3],
    },
    "used_cars": {
        "brand_code": [None, -1, 32],
        "seller_code": [None, -1, 4, 2**31 - 1],
        "selling_price": [*NON_FINITE_VALUES, 0.0, -0.0],
        "km_driven": [None, -1, 2**40],
    },
    "listing_lines": {
        "raw_line": [
            None,
            "",
            "\r",
            " ",
            "," * 19,
            "," * 20,
            LISTING_LINE,
            LISTING_LINE + "\r\r",
        ]
        + [
            LISTING_LINE.replace("Model", text)
            for text in ['"a,""b"""', '"a"b', 'a"b', '"a']
        ]
        + [LISTING_LINE.replace("Model", text) for text in ['""', '"NA"']]
        + [
            LISTING_LINE.replace("Model", text)
            for text in ['"' + '""' * 20_000 + '"', '"a\nb"', " x "]
        ]
        + [LISTING_LINE.replace("1000", text) for text in ['"12"', " 12", "1.0", "-0"]]
        + [LISTING_LINE.replace("1000", text) for text in ["9" * 18, "9" * 19]]
        + [
            LISTING_LINE.replace("4.5", text)
            for text in ["1e3", "4.", "-4", "N/A", "0", "٤"]
        ]
        + [
            LISTING_LINE.replace("False", text)
            for text in ["fALSE", "0", "yes", "falſe"]
        ]
        + [LISTING_LINE.replace("7,", ",", 1)],
    },
    "fruit_images": {
        "pixels": [
            None,
            [],
            [1] * 2353,
            [None] + [1] * 2351,
            [0] * 2352,
            [-300, 32767] * 1176,
        ],
        "class_code": [None, -1, 66, 67],
    },
    "quote_sentences": {
        "tokens": [
            None,
            [],
            [5],
            [0, 0],
            [1, None],
            [None],
            [-1, 3],
            [1999, 2000],
            [2**40, 1],
        ]
        + [[code % 2000 for code in range(0, 1500, 7)]],
        "category_code": [None, -1],
    },
    "training_outputs": {
        "outputs": [
            None,
            [],
            [1.0] * 4,
            [1.0] * 5,
            [0.0, -0.0, -1.0, -1.0],
            [-9e3, 9e3, 0.0, 9e3],
        ]
        + [[1.0, 2.0, 3.0, value] for value in NON_FINITE_VALUES],
        "true_class": [None, -1, 4],
        "stage": ["Test", "", "validation"],
        "epoch_no": [1000],
    },
    "documents": {
        "text": [
            None,
            "",
            "...",
            "ΟΔΟΣ ΣΑΣ İstanbul Straße",
            "one two",
            "a1b2c3",
            "word " * 21,
        ]
        + ["é é é!\r\nNext one here?", "\U00010400 Ａ z", "word " * 20],
    },
    "stories": {
        "text": [None, *EDGE_CASE_TEXTS, "a\r\nb\rc", " padded "],
        "published": [None],
        "shelf_mark": ["12D", "3f"],
    },
}

# In these tables, rows sharing an ID are exact duplicates. All other tables have unique IDs.
TABLES_WITH_DUPLICATES = ("fund_prices", "subscribers", "training_outputs")


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, appending a row per edge-case value with a new ID that exceeds 32 bits."""
    for name in ("code_names", "model_weights"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
    for name, values_by_column in EDGE_CASE_VALUES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        template, id_column, ids = (
            _get_template_row(name, table),
            table.column_names[0],
            count(2**40),
        )
        id_type = type(template[id_column])
        new_rows = [
            {**template, id_column: id_type(next(ids)), column: value}
            for column, values in values_by_column.items()
            for value in values
        ]
        if name == "listing_lines":
            new_rows = [
                {**row, "file_name": "z.csv", "line_no": n}
                for n, row in enumerate(new_rows, 2)
            ]
        n_copies = 3 if name in TABLES_WITH_DUPLICATES else 1
        edge_cases = pa.Table.from_pylist(new_rows * n_copies, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _get_template_row(name: str, table: pa.Table) -> dict:
    rows = table.to_pylist()
    if name == "fund_prices":
        return next(row for row in rows if row["price_date"] == "2021-10-05")
    if name == "training_outputs":
        return next(
            row for row in rows if row["true_class"] == 0 and len(row["outputs"]) == 4
        )
    return next(row for row in rows if None not in row.values())
