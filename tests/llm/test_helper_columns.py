"""Tables whose own columns are named like helper columns."""

from pyspark.sql import functions as F

from cohortscore.llm import line_runs, secrets, shingles, suffixes


def test_clashing_columns_stay_as_they_are(spark):
    # The credential is made up for the test.
    line = "one line of five words"
    documents = spark.createDataFrame([(1, f"{line}\ntoken=abcdef"), (2, f"{line}\n"), (3, line), (4, None)],
                                      "doc_id long, text string")
    names = ["_id", "_clean", "_rest", "_blob", "_kept", "_starts", "__id"]
    documents = documents.withColumns({c: F.lit(c) for c in names})
    masked = {r.doc_id: r for r in secrets.mask_secrets(documents).collect()}
    assert masked[1].text == f"{line}\n{secrets.MASK}" and masked[2].text == f"{line}\n" and masked[4].text is None
    cut = {r.doc_id: r for r in line_runs.delete_repeated_runs(documents).collect()}
    # A blank line that stays is not counted, though the text is then as empty as one that lost all its lines.
    assert {i: (r.text, r.lines_deleted) for i, r in cut.items()} == {
        1: (f"{line}\ntoken=abcdef", 0), 2: ("", 1), 3: ("", 1), 4: (None, 0)}
    assert all(r[c] == c for found in (masked, cut) for r in found.values() for c in names)


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    # Texts are made up for the test.
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(5, a), (5, b), (5, b), (7, b + " more"), (9, a), (None, a), (9, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = shingles.near_duplicates(documents).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in groups) == [
        (5, 56, 5), (5, 56, 5), (5, 56, 5), (7, 57, 5), (9, 0, 9), (9, 56, 5)]
    cut = suffixes.remove_repeats(documents).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in cut) == sorted([
        (5, 0, a), (5, 0, b), (5, 0, b), (7, len(b), " more"), (9, 0, ""), (9, len(a), "")])
