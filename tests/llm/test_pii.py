"""Test PII replacement with surrogates. All names, numbers, addresses and keys are synthetic test data."""

import ipaddress
import re
from itertools import product

import pytest

from stagebook.llm import queries
from stagebook.llm.pii import (
    assign_surrogates,
    find_mentions,
    replace_personal_data,
    surrogates,
)
from stagebook.llm.pii.names import SCRIPTS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag

SECRET = "made-up key"
TEXTS = {
    10: "Write to Jo.Roe7@mail.example.com, jo.roe7@mail.example.com or ed@mail.example.com.",
    11: "Call +1 (212) 555-0147, 212.555.0147, +33 6 39 98 12 34 or 06 39 98 12 34!",
    12: "Card 4111 1111 1111 1111 is 4111111111111111, order 4111111111111112.",
    13: "From 192.0.2.44 and 2001:db8::ff00:42; SSN 900-12-3456; IBAN GB82 WEST 1234 5698 7654 32.",
    14: 'token = "0123456789abcdef0123"',
    15: "Anna Quill met Peter Quill. Later ANNA thanked Mr. Quill, and Mrs. Zelda Fenn.",
    16: "Пришла Ольга Тестова, а потом Иван Тестов. Η Ελένη Δοκίμου ήρθε.",
    17: "A Quill is a pen. Version 1.2.3.4.5 of 2024-01-02 costs 1,234.50 at 10:30:15, see std::map and a@b.",
    18: f"{LONG_TEXT} JO.ROE7@MAIL.EXAMPLE.COM",
    19: "Ask John Tarrow Wexcombe, Emma van der Plonk or Dr. J. Ashgrove-Plonk. The Wexcombe-Fund pays.",
    20: "My name is Ödön Weißbrot, in capitals WEISSBROT. Пришла Глафира Пробовна Образцова.",
    21: "Moved from 221 Old Quillby Road to 12 rue de la Plume, then back to 221 Old Quillby Road.",
    22: "Order 4111111111111112 has shipped.",
    23: "Von Federkielstraße 17b über Tintenweg 4 nach Calle de la Pluma, 230 und zurück zur Federkielstraße 17b.",
    24: "Device 00:00:5E:00:53:AF is 00:00:5e:00:53:af, not 00:00:5e:00:53:b0.",
    25: f"Sent Bearer madeUpBearer0123456789, ghp_{'madeUp012' * 4} and AKIA{'MADEUP01' * 2}.",
    26: "Platz 3 ging an Calle, die Straße 12 km weit; see sk-learn-compatible-estimators.",
}
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *TEXTS.items(),
    *[(None, "at 192.0.2.44")] * 2,
    (None, "or 192.0.2.45"),
]


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def has_gender(name, gender):
    suffixes = tuple(
        suffix for script in SCRIPTS for suffix in script.endings[gender].split()
    )
    return name.endswith(suffixes) or any(
        name in script.names[gender].split() for script in SCRIPTS
    )


@pytest.fixture(scope="module")
def rows(spark):
    return replace_personal_data(
        with_conflicting_columns(create_documents_df(spark, ROWS)), SECRET
    ).collect()


@pytest.fixture(scope="module")
def new(rows):
    """Return a helper that extracts regex groups from a rewritten text and asserts none occur in the original."""

    def extract_surrogates(doc_id, pattern):
        groups = re.fullmatch(
            pattern, next(row.text for row in rows if row.doc_id == doc_id)
        ).groups()
        assert not any(group in TEXTS[doc_id] for group in groups)
        return groups

    return extract_surrogates


def test_mentions_of_same_entity_share_normalized_value(spark):
    mentions_df = find_mentions(
        create_documents_df(
            spark, [(doc_id, TEXTS[doc_id]) for doc_id in (11, 12, 15, 17)]
        )
    )
    assert bag(mentions_df.groupBy("kind", "value").count()) == bag(
        [
            ("phone", "2125550147", 2),
            ("phone", "639981234", 2),
            ("card", "4111111111111111", 2),
            ("female", "anna", 2),
            ("female", "zelda", 1),
            ("male", "peter", 1),
            ("surname", "quill", 3),
            ("surname", "fenn", 1),
        ]
    )


def test_emails_preserve_format_and_are_consistent_across_documents(new):
    first, second, domain, other, same_domain = new(
        10,
        r"Write to (\S+), ([a-z]{2}\.[a-z]{3}\d@([a-z]{4}\.[a-z]{7})\.com) or ([a-z]{2}@(\S+)\.com)\.",
    )
    assert first == second.capitalize() and other != second and domain == same_domain
    assert new(18, r"(?s).* (\S+)") == (second.upper(),)


def test_numbers_preserve_format_and_have_valid_check_digits(new):
    phones = new(
        11,
        r"Call \+1 (\(\d{3}\) \d{3}-\d{4}), ([\d.]{12}), \+33 (\d(?: \d\d){4}) or 0(\d(?: \d\d){4})!",
    )
    assert (
        re.sub(r"\D", "", phones[0]) == phones[1].replace(".", "")
        and phones[2] == phones[3]
    )
    spaced_card, plain_card = new(
        12, r"Card (41\d\d(?: \d{4}){3}) is (\d{16}), order 4111111111111112\."
    )
    assert spaced_card.replace(" ", "") == plain_card and passes_luhn(plain_card)
    *addresses, _, iban = new(
        13,
        r"From (\d{3}\.\d\.\d\.\d\d) and (\S{17}); SSN (\d{3}-\d\d-\d{4}); IBAN (GB\d\d [A-Z]{4}[ \d]{18})\.",
    )
    assert [ipaddress.ip_address(address).version for address in addresses] == [4, 6]
    assert (
        int(
            "".join(
                str(int(character, 36))
                for character in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )
    new(14, r'token = "([0-9a-f]{20})"')


def test_names_preserve_gender_script_and_coreference(new):
    name_re = "([A-Z][a-zà-ÿ]+)"
    anna, quill, peter, anna_upper, zelda, fenn = new(
        15,
        rf"{name_re} {name_re} met {name_re} \2\. Later (\w+) thanked Mr\. \2, and Mrs\. {name_re} {name_re}\.",
    )
    assert anna_upper == anna.upper() and len({anna, quill, peter, zelda, fenn}) == 5
    olga, _, ivan, _, eleni, _ = new(
        16,
        r"Пришла ([А-я]+) ([А-я]+ова), а потом ([А-я]+) ([А-я]+ов)\. Η ([Ά-ώ]+) ([Ά-ώ]+ου) ήρθε\.",
    )
    assert all(has_gender(name, "female") for name in (anna, zelda, olga, eleni))
    assert all(has_gender(name, "male") for name in (peter, ivan))


def test_replaces_every_part_of_multipart_names(new):
    name_re = "([A-Z][a-zà-ÿ]+)"
    parts = new(
        19,
        rf"Ask {name_re} {name_re} {name_re}, {name_re} van der {name_re} or Dr\. J\. {name_re}-\5\. The \3-Fund pays\.",
    )
    assert (
        len(set(parts)) == 6
        and has_gender(parts[0], "male")
        and has_gender(parts[3], "female")
    )


def test_detects_unlisted_names_by_introduction_or_patronymic(new):
    _, surname, surname_upper, glafira, *_ = new(
        20,
        r"My name is (\w+) (\w+), in capitals (\w+)\. Пришла ([А-я]+) ([А-я]+овна) ([А-я]+ова)\.",
    )
    assert surname_upper == surname.upper() and has_gender(glafira, "female")


def test_street_addresses_preserve_street_type_and_format(new):
    english_re = r"([1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{6}) Road"
    french_re = r"[1-9]\d rue de la ([A-Z][a-z]{4})"
    new(21, rf"Moved from {english_re} to {french_re}, then back to \1 Road\.")


def test_street_addresses_with_trailing_house_number(new):
    german_re = r"([A-Z][a-z]{8})straße ([1-9]\d[a-f])"
    spanish_re = r"Calle de la ([A-Z][a-z]{4}), [1-9]\d\d"
    new(
        23,
        rf"Von {german_re} über ([A-Z][a-z]{{5}})weg [1-9] nach {spanish_re} und zurück zur \1straße \2\.",
    )


def test_mac_addresses_preserve_vendor_prefix(new):
    device_re = "((?::[0-9A-Fa-f]{2}){3})"
    mac_upper, mac_lower, other_mac = new(
        24,
        rf"Device 00:00:5E{device_re} is 00:00:5e{device_re}, not 00:00:5e{device_re}\.",
    )
    assert mac_upper == mac_lower.upper() and other_mac != mac_lower


def test_access_keys_preserve_issuer_prefix(new):
    new(25, r"Sent Bearer ([A-Za-z]{12}\d{10}), ghp_(\w{36}) and AKIA([A-Z\d]{16})\.")


def test_replaces_twenty_thousand_names_in_one_document(spark):
    surnames = [
        "Qu" + "".join(letters) for letters in product("abcdefghijkl", repeat=4)
    ]
    text = "\n".join(f"Dr. {surname}, Room {surname.upper()}" for surname in surnames)
    (row,) = replace_personal_data(
        create_documents_df(spark, [(1, text)]), SECRET
    ).collect()
    entries = re.findall(r"Dr\. (\w+), Room (\w+)", row.text)
    assert all(surname_upper == surname.upper() for surname, surname_upper in entries)
    assert len({surname for surname, _ in entries} - set(surnames)) == len(surnames)


def test_pii_free_and_edge_case_rows(rows):
    clean_docs = [
        *EDGE_CASE_DOCUMENTS,
        (17, TEXTS[17]),
        (22, TEXTS[22]),
        (26, TEXTS[26]),
    ]
    assert bag(row[:2] for row in rows if not row.n_replaced) == bag(clean_docs)
    assert all(
        row.n_replaced == 0 and row.kinds == [] for row in rows if not row.n_replaced
    )
    null_id_texts = sorted(
        row.text for row in rows if row.doc_id is None and row.kinds == ["ipv4"]
    )
    assert (
        len(rows) == len(ROWS)
        and null_id_texts[0] == null_id_texts[1]
        and null_id_texts[1][3:] != null_id_texts[2][3:]
    )
    assert_conflicting_columns_preserved(rows)


def test_output_is_unchanged_when_findings_exceed_bitmap_capacity(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("stagebook.llm.rows._MAX_BITMAP_BITS", 2)
    fallback_rows = replace_personal_data(
        with_conflicting_columns(create_documents_df(spark, ROWS)), SECRET
    ).collect()
    assert sorted(fallback_rows, key=str) == sorted(rows, key=str)


def test_surrogates_are_unique_in_small_value_space(spark):
    values = [f"1.{a}.{b}.{c}" for a in range(10) for b in range(10) for c in range(10)]
    entities = [("ipv4", value) for value in values] + [
        ("email", f"{user}@example.com") for user in "aeiou"
    ]
    assigned = assign_surrogates(
        spark.createDataFrame(entities * 2, "kind string, value string"), SECRET
    ).collect()
    assert bag(row[:2] for row in assigned) == bag(entities)
    assert len(
        {row.surrogate for row in assigned} - {row.value for row in assigned}
    ) == len(entities)


def test_surrogates_are_deterministic_per_secret(spark, rows):
    entity_df = spark.createDataFrame(
        [("ipv4", "192.0.2.44")], "kind string, value string"
    )
    surrogate, other_surrogate = (
        assign_surrogates(entity_df, secret).first().surrogate
        for secret in (SECRET, "it's made up \\ too")
    )
    assert (
        f"at {surrogate}" in {row.text for row in rows} and other_surrogate != surrogate
    )
    with pytest.raises(ValueError):
        assign_surrogates(entity_df, "")


def test_query_plans_do_not_expose_secret(spark, monkeypatch):
    original_store, plans = surrogates.store, []
    monkeypatch.setattr(
        surrogates,
        "store",
        lambda rows: plans.append(rows._jdf.queryExecution()) or original_store(rows),
    )
    entity_df = spark.createDataFrame(
        [("email", "jo@example.com")], "kind string, value string"
    )
    assign_surrogates(entity_df, SECRET)
    plan_text = "".join(plan.toString() for plan in plans)
    assert "sha2" in plan_text and plan_text.count(SECRET) == 0


def test_empty_table(spark):
    assert replace_personal_data(create_documents_df(spark, []), SECRET).isEmpty()


def test_query_replaces_exactly_the_pii_without_python_udfs(spark, sample_dir):
    pii_re = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b[0-9a-fA-F]{40}\b|\d{16}"
    )
    result_df = queries.pii_surrogates(spark, sample_dir)
    rewritten = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        pii_values = [
            value
            for value in pii_re.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert rewritten[doc_id].n_replaced == len(pii_values)
        assert not any(value in rewritten[doc_id].text for value in pii_values)
        assert pii_re.split(rewritten[doc_id].text) == pii_re.split(text)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
