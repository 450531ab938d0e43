"""Reading untrusted JSON in the JVM, against Python's parser. All replies and materials are made up for the tests."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from proofmill.functions.json_values import (
    as_boolean,
    as_number,
    as_string,
    as_strings,
    fields,
)
from proofmill.operators.claims.materials import parse_claim_materials
from proofmill.sources.tables import CLAIMS
from tests.models.common import is_number, is_strings
from tests.support.builders import create_df

_SCALARS = [
    "null",
    "true",
    "0",
    "1.50",
    "-1e2",
    '""',
    '"a"',
    '"0.5"',
    r'"\\"',
    r'"\":"',
    r'"{\"a\":1,\"a\":2}"',
]


def _json_object_strategy(values):
    members = st.tuples(
        st.sampled_from(['"a":', '"b" : ', r'"a":', r'"\"":']), values
    ).map("".join)
    return st.lists(members, max_size=4).map(lambda items: "{" + ",".join(items) + "}")


_VALUES = st.recursive(
    st.sampled_from(_SCALARS),
    lambda children: _json_object_strategy(children)
    | st.lists(children, max_size=3).map(lambda items: f"[{','.join(items)}]"),
)


def test_fields_keep_last_value_and_type_with_nested_duplicate_keys(spark):
    texts = []

    @settings(derandomize=True, database=None, deadline=None, max_examples=500)
    @given(_json_object_strategy(_VALUES))
    def collect_examples(text):
        texts.append((text,))

    collect_examples()
    type_checks = {
        as_boolean: lambda value: isinstance(value, bool),
        as_number: is_number,
        as_string: lambda value: isinstance(value, str),
        as_strings: is_strings,
    }
    responses_df = spark.createDataFrame(texts, "text string").selectExpr(
        "*", f"{fields('text', 'ab')} AS reply"
    )
    parsed_df = responses_df.selectExpr(
        "text", "reply.a IS NOT NULL", *(reader("reply.a") for reader in type_checks)
    )
    for text, is_present, *parsed_values in parsed_df.collect():
        value = json.loads(text).get("a")
        assert is_present == ("a" in json.loads(text)), text
        assert parsed_values == [
            value if matches_type(value) else None
            for matches_type in type_checks.values()
        ], text


def test_material_parsing_preserves_numeric_literals_and_rounds_only_numbers(spark):
    text = '[{"file_id": 1.50, "role" :1e2, "file_order": 1.5}, {"file_id": "\\"role\\": 1", "file_order": "1.5"}]'
    materials_df = parse_claim_materials(
        create_df(spark, CLAIMS, [dict(claim_id="c", materials_json=text)])
    ).orderBy("material_index")
    actual = [(row.file_id, row.role, row.file_order) for row in materials_df.collect()]
    assert actual == [("1.50", "1e2", 2), ('"role": 1', None, None)]
