"""Personal data in loose formats is found; dates, amounts and version numbers are left alone. All data is made up."""

import random

from ledgerworks.llm.personal_data import find_personal_data


def _documents(n: int):
    """Texts with a strict span each, two thirds of them with loose ones too; returns rows and (doc_id, start, end) of the loose spans."""
    pick = random.Random(5)
    rows, loose = [], set()
    for i in range(n):
        name, site = f"{pick.choice(['joe', 'ann', 'kim.lee'])}{pick.randrange(90)}", pick.choice(["example", "mail-host", "post"])
        number = f"{pick.randrange(200, 999)}-{pick.randrange(200, 999)}-{pick.randrange(1000, 9999)}"
        text = pick.choice([f"Please write to {name}@{site}.com for details. ", f"You can call +1 {number} at any time. "])
        text += f"Published 20{pick.randrange(10, 25)}-{pick.randrange(10, 13)}-{pick.randrange(10, 29)}, version 4.{pick.randrange(300, 999)}.1.2, price {pick.randrange(10, 99)}.50 only. "
        for lead, span in ((("Please write to ", f"{name} [at] {site} [dot] com"), ("You can call ", number)) if i % 3 else ()):
            text += lead
            loose.add((i, len(text), len(text) + len(span)))
            text += span + " today. "
        rows.append((i, text))
    return rows, loose


def test_loose_formats_are_found_and_other_numbers_are_not(spark):
    rows, loose = _documents(400)
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    strict = sum(r[f"n_{kind}"] for r in found for kind in ("email", "ip", "card", "phone"))
    spans = {(r["doc_id"], *map(int, s.split(":")[1:])) for r in found for s in r["spans"].split(",") if s}
    assert len(spans & loose) >= 0.9 * len(loose)
    assert len(spans - loose) <= strict + 0.02 * len(loose)
