"""Quality verdicts for scripts that no reference has; all texts are made up."""

import random

from proscenium.llm.quality_rules import judge_quality


def test_clean_text_of_other_scripts_is_kept(spark):
    draw = random.Random(4)
    letters = {"ko": "가나다라마바사아자차카타파하", "hi": "कखगघचछजझटठडढतथदधनपफबभमयरल", "en": "etaoinshrdlu"}
    word = lambda lang: "".join(draw.choices(letters[lang], k=draw.randint(2, 6)))
    text = lambda lang: " ".join((["the", "of", "and", "to"] if lang == "en" else []) + [word(lang) for _ in range(120)]) + "."
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en"] * 40 + ["ko"] * 20 + ["hi"] * 20)] + [(90, "#$%& |<> " * 60 + " ".join(map(str, range(90))), "en"), (91, None, None)]
    found = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [k for k, kept in sorted(found.items()) if not kept] == [90, 91]
