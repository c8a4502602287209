"""Test incremental row parsing of synthetic workbooks against a full ElementTree parse."""

import cProfile
import pstats
import random
from xml.etree import ElementTree

import pytest

from seatledger.sources.sheet_xml import iter_row_batches

CELL = '<Cell s:StyleID="a"> <Data s:Type="String">é > 1\n</Data></Cell>\r\n'
CONTENTS = [
    *[CELL] * 8,
    "<Cell><Data></Data></Cell>",
    "<Cell><Data>a&amp;b</Data></Cell>",
    "<Cell><Data>a\r\nb</Data></Cell>",
    '<Cell s:Index="7"><Data>x</Data></Cell>',
    '<Cell><Data s:Type=">">x</Data></Cell>',
    "<Row/>",
    f"<!--<Row>{CELL}-->",
    f"<![CDATA[<Row>{CELL}]]>",
    f"<?note <Row>{CELL}?>",
    f"<Group>{CELL}</Group>",
    f"<Cell><Data><Row>{CELL}</Row></Data></Cell>",
]


@pytest.mark.parametrize(
    "prolog, encoding",
    [
        ("", "utf-8"),
        ("", "utf-16"),
        ('<?xml version="1.0" encoding="utf-8"?>', "utf-8-sig"),
        ('<?xml version="1.0" encoding="ISO-8859-1"?>', "latin-1"),
        ('<!DOCTYPE T [<!ATTLIST Cell s:Index CDATA "3">]>', "utf-8"),
    ],
)
def test_parsed_cells_match_element_tree(prolog, encoding):
    rng = random.Random(0)
    rows = "".join(
        f"<Row>{''.join(rng.choices(CONTENTS, k=4))}</Row>" for _ in range(300)
    )
    content = f'{prolog}<T xmlns:s="s">{rows}{CELL}</T>'.encode(encoding)
    expected = [
        [
            (c.get("{s}Index"), "".join(c.find("Data").itertext()))
            for c in row.findall("Cell")
        ]
        for row in ElementTree.fromstring(content).iter("Row")
    ]
    for size in (7, 211, len(content)):
        batches = iter_row_batches(
            content[n : n + size] for n in range(0, len(content), size)
        )
        actual = [
            [(c.get("Index"), c["Data"]) for c in row]
            for batch in batches
            for row in batch
        ]
        assert actual == expected


@pytest.mark.parametrize("prefix", ["ss", "Data", "Cell"])
def test_namespace_prefix_does_not_affect_parsed_cells(prefix):
    rng = random.Random(0)
    fragments = [content for content in CONTENTS if "CDATA" not in content]
    rows = "".join(
        f"<Row>{''.join(rng.choices(fragments, k=4))}</Row>" for _ in range(300)
    )
    plain = prefixed = f'<T xmlns:s="s" xmlns:{prefix}="p">{rows}</T>'
    for name in ("Row", "Cell", "Data"):
        for bracket in ("<", "</"):
            for delimiter in " />":
                tag = f"{name}{delimiter}"
                prefixed = prefixed.replace(
                    f"{bracket}{tag}", f"{bracket}{prefix}:{tag}"
                )
    assert list(iter_row_batches([prefixed.encode()])) == list(
        iter_row_batches([plain.encode()])
    )


def test_prefixed_cells_are_parsed_without_per_cell_calls():
    cells = "<ss:Cell><ss:Data>x</ss:Data></ss:Cell>" * 1000
    with cProfile.Profile() as profile:
        batches = list(
            iter_row_batches([f'<ss:Row xmlns:ss="s">{cells}</ss:Row>'.encode()])
        )
    assert batches == [[[{"Data": "x"}] * 1000]]
    assert pstats.Stats(profile).total_calls < 1000
