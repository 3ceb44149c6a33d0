"""Test that pseudonyms are valid, consistent and reversible. All keys and PII are synthetic or published examples."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import physical_plan, rows
from tests.llm.corpora import documents, with_conflicting_columns
from tillcast.llm.kernels.feistel import FeistelPermutation
from tillcast.llm.kernels.identifiers import FORMATS, Cipher
from tillcast.llm.pseudonyms import pseudonymize, rewrite

KEY = b"made-up test key"
PII_VALUES = {
    "Jo.Müller+7@mail.example.com": "email",
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "202 555 0143": "phone",
    "+351 21 123 4567": "phone",
    "+1 (202) 555-0143": "phone",
    "202.555.0199": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "203.0.113.42": "ip",
    "1987-03-09": "date",
    "29.02.2000": "date",
    "12/31/1999": "date",
}
NON_PII_VALUES = """
    4111111111111112 DE88370400440532013000 666-05-1120 203.0.113.256 1.2.3.4.5 2023-02-29 1850-01-01
    0.4111111111111111 a4111111111111111f version 4.0. @handle"""
TEXT_FRAGMENTS = [*PII_VALUES, *NON_PII_VALUES.split(), "24", "BBVA"]


def apply_cipher(text: str, key: bytes = KEY, inverse: bool = False) -> str:
    return rewrite(text, Cipher(key, inverse))[0] or text


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 17, 1000])
def test_feistel_network_permutes_any_range(size):
    permute = FeistelPermutation(KEY, "test", size)
    permuted = list(map(permute, range(size)))
    assert (
        sorted(permuted)
        == [permute(value, inverse=True) for value in permuted]
        == list(range(size))
    )
    assert size < 10 or list(
        map(FeistelPermutation(KEY, "other", size), range(size))
    ) != permuted != sorted(permuted)


@pytest.mark.parametrize("value, kind", PII_VALUES.items())
def test_pseudonym_is_a_different_valid_value_with_the_same_format(value, kind):
    for key in (bytes([key_byte]) for key_byte in range(30)):
        text, spans = rewrite(f"é ({value})!!", Cipher(key))
        assert spans == [(kind, 3, 3 + len(value))]
        assert text[3:-3] != value and shape(text) == shape(f"é ({value})!!")
        assert apply_cipher(text, key, inverse=True) == f"é ({value})!!"


def test_pseudonyms_have_valid_check_digits():
    card = apply_cipher("4111111111111111")
    iban = apply_cipher("DE89370400440532013000")
    assert (
        sum(map(int, card[1::2] + "".join(str(2 * int(digit)) for digit in card[::2])))
        % 10
        == 0
    )
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_values_that_fail_validation_are_unchanged():
    assert rewrite(NON_PII_VALUES, Cipher(KEY)) == (None, [])


def test_pseudonym_is_consistent_across_formats():
    def pseudonym_digits(text: str) -> str:
        return re.sub(r"\D", "", apply_cipher(text))[-10:]

    assert pseudonym_digits("4111 1111 1111 1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert (
        pseudonym_digits("+1 (202) 555-0143")
        == pseudonym_digits("202-555-0143")
        == pseudonym_digits("+12025550143")
    )
    assert apply_cipher("JO.SMITH@EXAMPLE.COM").lower() == apply_cipher(
        "jo.smith@example.com"
    )
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%Y-%m-%dT00:00:00Z",
    ]
    assert (
        len(
            {
                datetime.strptime(
                    apply_cipher(datetime(1987, 3, 19).strftime(fmt)), fmt
                )
                for fmt in date_formats
            }
        )
        == 1
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(PII_VALUES)),
            st.sampled_from([", ", "\n", " and ", " wide gap " * 40]),
        )
    )
)
def test_consecutive_values_are_all_replaced_and_restored(parts):
    text = "".join(value + separator for value, separator in parts)
    assert apply_cipher(text) == "".join(
        apply_cipher(value) + separator for value, separator in parts
    )
    assert apply_cipher(apply_cipher(text), inverse=True) == text


@pytest.mark.parametrize("follower", [" 250 euros", " BBVA", " 24 hours", " 2024"])
def test_pseudonym_is_independent_of_trailing_text(follower):
    for value in PII_VALUES:
        assert (
            apply_cipher(f"pay {value}{follower}")
            == f"pay {apply_cipher(value)}{follower}"
        )
    variable_length_phone = "+49 30 1234567"
    assert apply_cipher(variable_length_phone + follower).startswith(
        apply_cipher(variable_length_phone)
    )
    assert apply_cipher("+44 (0)20 7946 0958") == apply_cipher(
        "+44 20 7946 0958"
    ).replace(" ", " (0)", 1)


@pytest.mark.parametrize(
    "first, last",
    [
        ("01.02.2020", "03.02.2020"),
        ("203.0.113.42", "203.0.113.50"),
        ("2020-02-01", "2020-02-03"),
        ("10.0.0.1", "9"),
    ],
)
def test_both_ends_of_a_range_are_replaced(first, last):
    assert (
        apply_cipher(f"{first}-{last}")
        == f"{apply_cipher(first)}-{apply_cipher(last)}"
        != f"{first}-{last}"
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from(" -.,")), max_size=4
    )
)
def test_detection_matches_brute_force_substring_search(parts):
    text = "".join(map("".join, parts))
    cipher = Cipher(KEY)
    matched_offsets = set()
    replacements = []
    for fmt, start in product(FORMATS, range(len(text))):
        for end in range(len(text), start, -1):
            match = fmt.pattern.fullmatch(text, start, end)
            if (
                match
                and matched_offsets.isdisjoint(range(start, end))
                and fmt.stands_alone(match)
                and fmt.rewrite(match, cipher)
            ):
                replacements.append((start, end, fmt.rewrite(match, cipher)))
                matched_offsets.update(range(start, end))
    expected = text
    for start, end, pseudonym in sorted(replacements, reverse=True):
        expected = expected[:start] + pseudonym + expected[end:]
    assert apply_cipher(text) == expected


def test_pseudonymize_preserves_rows_and_columns(spark):
    card = "4111111111111111"
    filler = "word 1 " * 200_000
    records = [
        (None, card),
        (1, None),
        (2, ""),
        (3, f"{card} {card}"),
        (3, f"{card} {card}"),
        (4, filler + card),
    ]
    docs = with_conflicting_columns(documents(records), "spans", "kind")
    result = pseudonymize(docs, KEY, spans="spans")
    assert result.columns == docs.columns and "Exchange" not in physical_plan(result)
    expected = [
        (doc_id, text and text.replace(card, apply_cipher(card)))
        for doc_id, text in records
    ]
    assert rows(result, "doc_id", "text") == expected
    assert [len(spans) for _, spans in rows(result, "doc_id", "spans")] == [
        1,
        0,
        0,
        2,
        2,
        1,
    ]
    assert (
        rows(
            pseudonymize(result.where("doc_id = 3"), KEY, inverse=True),
            "doc_id",
            "text",
        )
        == records[3:5]
    )
    assert rows(pseudonymize(documents([card]), KEY, kinds=["date"])) == [(0, card)]
    assert rows(pseudonymize(documents([]), KEY)) == []
