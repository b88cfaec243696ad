"""Known forms of secrets, and what only looks like one. All credentials are made up for the test."""

from proscenium.llm import secret_scan
from proscenium.sources.store import TableStore


def test_known_forms_are_hidden_and_harmless_runs_stay(spark):
    body = "\n".join("MIIEabcdEFGH" * 5 + line for line in ("a1b2", "cdef")) + "\nshortEnd="
    made = lambda i: f"{i * 7919 % 1000:03d}aXf{i}c0Qbe1d24e{i}Zk{i * i}wPq{i}mnT"
    forms = [
        lambda i: ("see ghp_{} there", f"{made(i)}abcdefghijklmnopq"[:36]), lambda i: ("Authorization: Bearer {} sent", made(i)),
        lambda i: ("login password={} ok", f"hunter{i}"), lambda i: ('set "api_key": "{}" here', "correcthorse" + "abcdefghij"[i % 10]),
        lambda i: ("-----BEGIN PRIVATE KEY-----{}-----END PRIVATE KEY-----", f"\n{body}\n"),
    ]
    plain = [
        lambda i: f"order {10**15 + i} paid", lambda i: f"read https://site.test/{made(i).lower()} today",
        lambda i: f"row 123e4567-e89b-12d3-a456-{426614174000 + i} done", lambda i: f"commit {10**15 + i * 7919:x}{10**17 + i:x} merged",
    ]
    rows, want = [], {}
    for i in range(40):
        for form in forms:
            frame, secret = form(i)
            want[len(rows)] = frame.format("[secret]")
            rows.append((len(rows), frame.format(secret)))
        for form in plain:
            want[len(rows)] = form(i)
            rows.append((len(rows), form(i)))
    want = {k: t.replace("ghp_[secret]", "[secret]") for k, t in want.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_candidates(docs)
    judged = secret_scan.judge_findings(found, secret_scan.fit_forest(secret_scan.label_known_forms(found)))
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, judged).collect()} == want


def test_unknown_candidates_are_left_out_of_training(spark):
    found = secret_scan.find_candidates(spark.createDataFrame([(1, "run Xk29dLq0PzR7mWv3Tb8s now"), (2, "password: required here")], "doc_id long, text string"))
    assert [r.label for r in secret_scan.label_known_forms(found).collect()] == [None, None]


def test_scan_after_a_stored_table_was_written(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("halls", spark.createDataFrame([(1, "Odeon", 90, "Lyon")], "hall_id long, hall_name string, capacity int, city string"), "overwrite")
    rows = [(i, f"password=hunter{i}x" if i % 2 else f"order {10**15 + i} paid") for i in range(20)]
    found = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    judged = secret_scan.judge_findings(found, secret_scan.fit_forest(secret_scan.label_known_forms(found)))
    assert {r.doc_id for r in judged.where("is_secret").collect()} == set(range(1, 20, 2))
