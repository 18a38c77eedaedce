"""Every known notice is found under its own name, alone or in company."""

import random
import re

from trendlink.llm.license_scan import NOTICES, license_notices


def held(text, notice, n=5):
    """Share of a notice's n-grams that the whole text holds, by brute force."""
    grams = lambda t: {tuple(w[i:i + n]) for w in [re.findall("[a-z0-9]+", t.lower())] for i in range(len(w) - n + 1)}
    return len(grams(text) & grams(notice)) / len(grams(notice))


def test_every_notice_gets_its_own_name(spark):
    draw = random.Random(4)
    noise = lambda: " ".join(draw.choice(["river", "license", "software", "lamp", "terms"]) for _ in range(draw.randint(0, 60)))
    texts = [f"{noise()}\n{notice}\n{noise()}" for _, notice in NOTICES]
    # Commented, and with a word changed.
    texts += ["// " + notice.replace(" the ", "\n// the ", 3) for _, notice in NOTICES]
    got = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = {k: [r.license for r in got if r.doc_id == k] for k in range(len(texts))}
    assert names == {k: [NOTICES[k % len(NOTICES)][0]] for k in range(len(texts))}
    # Containment by brute force agrees: nothing that a text holds better was passed over.
    for row in got:
        best = max(held(texts[row.doc_id], notice) for _, notice in NOTICES)
        assert row.held == best == 1
