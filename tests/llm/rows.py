"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha ki lo mu ne".split() for b in "ra se ti vo nu lin mor tas".split()]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a long text, copies, near copies, shared passages."""
    shared, base = sentence(1, 80), sentence(2, 200)
    texts = [base, base.upper(), base, f"{base} moreover", None, "", "  \n\t ", "one", "one two", "12 34 !?", "É é É",
             sentence(3, 30) + f" {shared} " + sentence(4, 30), sentence(5, 40) + f" {shared} " + sentence(6, 9),
             shared, sentence(7, 30_000), "ab" * 400, "x" + "ab" * 300, *(sentence(s, 60) for s in range(10, 30))]
    rows = [(3 * i + 1, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def clashing(docs):
    """The same rows with extra columns named like the operators' own."""
    names = ("id", "text_sha256", "keep_id", "group_size", "shard", "slot", "copies", "target", "source_size", "lang_pred",
             "score", "to", "data", "doc", "n", "component_id", "fingerprint")
    return docs.selectExpr("*", *(f"'extra' AS {n}" for n in names))


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
