"""Tests for license detection and inheritance, using a synthetic repository."""

from __future__ import annotations

import pytest

from orderloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderloom.llm.licenses import MIN_SIMILARITY, TemplateIndex, scan_licenses
from orderloom.sources.inputs import create_local_df
from tests.llm.corpus import (
    in_order,
    generate_text,
    collect_values,
    with_clashing_columns,
)

MIT_FILE = """Copyright (c) 2020 Somebody. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights to use it.
"""
GPL_HEADER = """# Frobnicator is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License.
import os
"""
TEMPLATE_INDEX = TemplateIndex(TEMPLATES, {}, MIN_SIMILARITY)


def make_files_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "path string, text string")
    )


def test_identifies_every_template_embedded_in_text():
    for license_id, template in TEMPLATES:
        text = f"{generate_text(1, 20)}\n// {template.upper()}\n{generate_text(2, 20)}"
        assert TEMPLATE_INDEX.best_match(text.encode()) == (license_id, 1.0)


@pytest.mark.parametrize(
    "text",
    ["She lost her driving license at MIT.", "Licensed under the Foo License", ""],
)
def test_incidental_mentions_and_unknown_licenses_do_not_match(text):
    assert (
        TEMPLATE_INDEX.best_match(
            f"The general public likes version 3. This work is {text}".encode()
        )
        is None
    )
    assert TEMPLATE_INDEX.best_match(text.encode()) is None


def test_terms_with_high_document_frequency_are_downweighted():
    templates = [("Own", "shared under the grand old terms")]
    text = b"shared under the grand old rules"
    uniform_similarity = TemplateIndex(templates, {b"": 1000}, 0).best_match(text)[1]
    assert uniform_similarity == pytest.approx(9 / 11)
    assert (
        TemplateIndex(
            templates, {b"": 1000, b"terms": 999, b"rules": 999}, 0
        ).best_match(text)[1]
        > uniform_similarity
    )


def test_uses_in_file_notice_and_falls_back_to_nearest_license_file(spark):
    no_license = (None, None, None)
    inherited_mit = ("MIT", "inherited", "app/LICENSE")
    cases = [
        ("app/LICENSE", MIT_FILE, ("MIT", "license_file", "app/LICENSE")),
        *[("app/main.py", "print(1)", inherited_mit)] * 2,
        ("/app//deep/er/empty.py", "", inherited_mit),
        ("app/null.py", None, inherited_mit),
        ("app/gpl.py", GPL_HEADER, ("GPL-2.0", "header", "app/gpl.py")),
        (
            "app/long.txt",
            generate_text(3, 60_000) + " All rights reserved.",
            (ALL_RIGHTS_RESERVED, "header", "app/long.txt"),
        ),
        ("app/lib/COPYING", "ISC License", ("ISC", "license_file", "app/lib/COPYING")),
        (
            "app/lib/licence.md",
            "MIT License",
            ("MIT", "license_file", "app/lib/licence.md"),
        ),
        ("app/lib/x/y.c", "int y;", ("ISC", "inherited", "app/lib/COPYING")),
        ("app/library/z.c", "int z;", inherited_mit),
        ("app/own/LICENSE", "Ask us first.", (None, "inherited", "app/own/LICENSE")),
        ("app/own/secret.c", "int s;", (None, "inherited", "app/own/LICENSE")),
        ("other/license.py", "# MIT License", ("MIT", "header", "other/license.py")),
        ("other/file.py", "pass", no_license),
        ("", "pass", no_license),
        (None, "pass", no_license),
        (None, "Licensed under CC BY-NC 4.0.", ("CC-BY-NC-4.0", "header", None)),
    ]
    scanned = scan_licenses(make_files_df(spark, [case[:2] for case in cases]))
    actual = collect_values(
        scanned, "path", "license", "license_origin", "license_path"
    )
    assert actual == in_order((path, *expected) for path, _, expected in cases)


def test_root_license_file_applies_to_all_files(spark):
    scanned = scan_licenses(
        make_files_df(
            spark, [("LICENSE.txt", MIT_FILE), ("a.py", ""), ("b/c/d.py", "")]
        )
    )
    assert collect_values(scanned, "license") == [("MIT",)] * 3


def test_empty_input(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
