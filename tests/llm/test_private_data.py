"""All addresses, numbers and names here are made up for the tests."""

import random
import re

from headway.llm.private_data import find_private_data
from small_corpus import SCHEMA, corpus, texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), order, m.end(), kind))
    return sorted(spans)


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(4)
    bits = ["a.b@c.de", "x_y@z.org_e@f.gh", "@", ".", "é", "日本", "𝔘", " ", " ", "\n", "4111 1111 1111 1111", "4111111111111112", "+1 (200) 555-0100",
            "+", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.0.0.1", "-", "123", "word", "a@b", "a@b.c.", "5500-0000-0000-0004"]
    values = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    values += ["a@b.cd " * 700, "1 " * 30000, "x" * 9000, "1" * 9000, *texts(rows=5)]
    docs = corpus(spark, values)
    got = {r.doc_id: [(s.start, s.kind_no, s.end, s.kind) for s in r.base] for r in find_private_data(docs).collect()}
    assert got == {r.doc_id: expected(r.text) for r in docs.collect()}


def test_a_name_next_to_one_address_is_found_everywhere(spark):
    near = [f"word{i} Mirabel wrote{i} from mirabel@example.org to{i} The office" for i in range(8)]
    rest = [f"The day number {i} and The night" for i in range(30)] + ["Later Mirabel left."]
    rows = {r.doc_id // 3: r for r in find_private_data(corpus(spark, near + rest)).collect()}
    assert rows[0].text == "word0 <term> wrote0 from <email> to0 The office"
    assert rows[38].text == "Later <term> left." and rows[38].base == []
    assert rows[9].text == rest[1]
    copies = [near[0]] * 9
    assert all("Mirabel" in r.text for r in find_private_data(corpus(spark, copies)).collect())


def test_empty_table(spark):
    assert find_private_data(spark.createDataFrame([], SCHEMA)).count() == 0
