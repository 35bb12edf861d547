"""Records of failed client-sync batches; all customers here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from ordenia.sources import payloads as pl


def customer(code, **more):
    return {"cardcode": code, "companyId": 1, "cardname": code.strip().upper(), **more}


def test_damaged_arrays_are_read_up_to_the_fault():
    whole = '{"a": "}]", "b": {"c": [1, 2]}}'
    for text, want in {
        f"[{whole}, {whole}": f"[{whole},{whole}]",
        f" [\n{whole} , {{'a': 1}}, {whole}]": f"[{whole}]",
        f"[{whole}]}} junk": f"[{whole}]",
        f'[7, {whole}, {{"a": NaN}}, {whole}]': f"[null,{whole}]",
        f'[{whole}, {{"a": "cut': f"[{whole}]",
        whole: "[]", "": "[]", "[": "[]", "[" * 100_000: "[]",
    }.items():
        assert pl._complete_objects(text) == want
