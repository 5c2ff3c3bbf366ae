"""Tests for secret detection and status classification. All credentials in this file are fake."""

import hashlib
import random

from chatdigest.llm import queries
from chatdigest.llm.secrets import find_secrets
from tests.llm.brute_force import BASE_SECRETS, find_base_secrets
from tests.llm.corpus import documents
from tests.support import read_rows, sorted_rows


def made_up(seed, length=30):
    return "".join(random.Random(seed).choices("ghjkmnpqGHJKMNPQ23456789", k=length))


def spans(findings, *columns):
    return sorted_rows(findings.select("document.doc_id", *columns))


def test_base_spans_match_reference_regexes(spark, as_if_large, stored_plans):
    rng = random.Random(1)
    fragments = ["token", "Api_Key", "secret", "=", " : ", '"', " ", "😀", "\n"]
    fragments += ["AKIA", "A1B2C3", "0123456789abcdef", "to\u212aen"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["token=secret = abcdefgh", f"é{'ab' * 16} " * 5000]
    findings = spans(
        find_secrets(documents(spark, texts, source=["one"] * len(texts))),
        "kind",
        "start",
        "end",
    )
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_base_secrets(text)
    )
    assert [span for span in findings if span[1] in BASE_SECRETS] == expected
    assert not any("Python" in plan or "Arrow" in plan for plan in stored_plans)


def test_ownership_distinguishes_examples_from_likely_live_credentials(spark):
    rows = [
        *(
            (
                f"tutorial {n}: token={made_up(1)} or {made_up(2)}",
                f"owner{n}",
                "example",
            )
            for n in range(3)
        ),
        *((f"service {n}: token={made_up(3)}", "careless", "live") for n in range(3)),
        *((f"mirrored: token={made_up(4)}", f"owner{n}", "live") for n in range(3)),
        *(
            (f"partner {n}: token={made_up(5)}", owner, "shared")
            for n, owner in enumerate(["partner", None])
        ),
        ("password = your_password_here", "careless", "placeholder"),
    ]
    texts, owners, statuses = zip(*rows)
    findings = spans(
        find_secrets(documents(spark, texts, source=owners)), "kind", "status"
    )
    assert findings == [
        (doc_id, "assign", status) for doc_id, status in enumerate(statuses)
    ]


def test_detects_additional_secret_types_with_single_owner(spark):
    secrets = {
        "service_token": "ghp" + f"_{made_up(1)}",
        "web_token": f"eyJ{made_up(2)}.{made_up(3)}.{made_up(4)}",
        "url_password": f"://ada:{made_up(5, 12)}@",
        "private_key": f"-----BEGIN TEST PRIVATE KEY-----\n{made_up(6)}\n-----END TEST PRIVATE KEY-----",
        "random": made_up(7),
    }
    texts = [
        *(f"see {secret} there" for secret in secrets.values()),
        "Donaudampfschifffahrtsgesellschaft",
    ]
    findings = spans(
        find_secrets(documents(spark, texts, source=["one"] * len(texts))),
        "kind",
        "start",
        "end",
    )
    assert findings == [
        (doc_id, kind, 4, 4 + len(secret))
        for doc_id, (kind, secret) in enumerate(secrets.items())
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd, work):
    with_secrets = odd.replace(
        ["this row is here twice over", "this one has no id at all"],
        "passwd: made-up-1",
        "text",
    )
    with_secrets.write.parquet(f"{work}/documents.parquet")
    result = sorted_rows(
        queries.secret_scan(spark, work), "doc_id", "n_assign", "spans"
    )
    unchanged = [
        (doc_id, 0, "hex:0:30000" if doc_id == 5 else "") for doc_id in range(7)
    ]
    assert result == [
        (None, 1, "assign:0:17"),
        *unchanged,
        *[(90, 1, "assign:0:17")] * 2,
    ]
    assert find_secrets(odd.limit(0)).isEmpty()


def test_sample_span_digests_match_reference(spark, sample_dir):
    def hash_spans(text):
        return hashlib.sha256(
            ",".join(
                ":".join(map(str, span)) for span in find_base_secrets(text)
            ).encode()
        ).hexdigest()

    expected = sorted(
        (row["doc_id"], hash_spans(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    assert (
        sorted_rows(queries.secret_scan(spark, sample_dir), "doc_id", "base_sha256")
        == expected
    )
