"""Pseudonyms keep format, validity and links. All personal values are made up for the test."""

import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from cairn.llm.pseudonyms import FOUND, permute_digits, pseudonymise


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_short_digit_strings_are_permuted(spark):
    found = spark.range(1000).select(permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("x")).collect()
    assert {r.x for r in found} == {f"{i:03}" for i in range(1000)}


def test_every_day_gets_its_own_day(spark):
    days = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73049, 37)] + ["2099-12-31"]
    text = pseudonymise(spark.createDataFrame([(" ".join(days),)], "text string"), "k").first().private.text.split(" ")
    assert len(set(text)) == len(days) and all(date.fromisoformat(d) for d in text) and text != days


def test_values_keep_their_format_and_links(spark):
    values = ["4539 1488 0343 6467", "4539148803436467", "+1 (868) 555-8142", "555-123-4567", "123-45-6789", "10.20.30.255", "2024-02-29", "a.b@mail.example.com"]
    plain = ["4539148803436468", "1.2.3.4.5", "2023-02-30", "version 2.0.1", "room 12", "300.1.1.1", "x1234567890123456"]
    first, second = "So: " + ", ".join(values) + ".", "\n".join(plain + values)
    rows = [(1, first, "x"), (2, second, "x"), (3, None, "x"), (4, "", "x"), (5, values[1], "x"), (5, values[1], "x"), (6, " @ 1", "x")]
    out = {r.doc_id: r.private for r in pseudonymise(spark.createDataFrame(rows, "doc_id int, text string, kinds string"), "k").collect()}
    assert (out[3].text, out[4].text, out[6].text) == (None, "", " @ 1") and out[3].kinds == []
    new = out[1].text[4:-1].split(", ")
    assert out[2].text.split("\n") == plain + new and out[5].text == new[1]
    assert out[1].kinds == ["card", "card", "phone", "phone", "social", "address", "date", "email"]
    for old, other in zip(values[:-3], new):
        assert old != other and re.sub(r"\d", "9", old) == re.sub(r"\d", "9", other)
    assert luhn(new[1]) and new[0].replace(" ", "") == new[1] and new[2].startswith("+1 (")
    assert all(re.fullmatch(FOUND, value) for value in new)
    assert pseudonymise(spark.createDataFrame(rows[:1], "doc_id int, text string, x string"), "other").first().private.text != out[1].text


def replaced(spark, texts):
    return [r.private for r in pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()]


def test_numbers_beside_a_card_number(spark):
    card = "4111 1111 1111 1111"
    around = ["{}", "{} 12/27", "{} 123", "12 {}", "123 {} 12/27 123", "2024 {}", "{} 2027", "{} 1234 12/27"]
    rows = replaced(spark, [a.format(card) for a in around] + ["3782 822463 10005 1234", "7 4111111111111111 12/27", f"{card} 5500 0000 0000 0004"])
    new = rows[0].text
    assert new != card and luhn(new.replace(" ", ""))
    assert [r.text for r in rows[: len(around)]] == [a.format(new) for a in around]
    assert rows[-3].text.endswith(" 1234") and rows[-3].kinds == ["card"]
    assert rows[-2].text == f"7 {new.replace(' ', '')} 12/27"
    assert rows[-1].text.startswith(new) and rows[-1].kinds == ["card", "card"]


def test_dates_in_other_formats(spark):
    dates = ["1987-03-14", "14/03/1987", "03/14/1987", "14.03.1987", "14-03-1987", "1987/03/14", "14 March 1987", "March 14, 1987", "14 MAR 1987", "14th March 1987", "1987-03-14T00:00"]
    rows = replaced(spark, [f"born {d}." for d in dates])
    y, m, d = rows[0].text[5:-1].split("-")
    day = date(int(y), int(m), int(d))
    n, nth = day.day, {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10 if day.day not in (11, 12, 13) else 0, "th")
    assert [r.text[5:-1] for r in rows] == [f"{y}-{m}-{d}", f"{d}/{m}/{y}", f"{m}/{d}/{y}", f"{d}.{m}.{y}", f"{d}-{m}-{y}", f"{y}/{m}/{d}", f"{n} {day:%B} {y}",
                                            f"{day:%B} {n}, {y}", f"{n} {day:%b} {y}".upper(), f"{n}{nth} {day:%B} {y}", f"{y}-{m}-{d}T00:00"]
    assert all(r.kinds == ["date"] for r in rows) and replaced(spark, ["31/02/1987"])[0].text == "31/02/1987"


def test_phone_numbers_keep_one_pseudonym_in_all_formats(spark):
    # Made-up numbers.
    forms = ["+1 868 555 8142", "+18685558142", "868 555 8142", "1-868-555-8142", "(868) 555-8142", "8685558142", "868.555.8142x12", "868-555-8142 ext. 9"]
    british = ["020 7946 0958", "+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"]
    others = ["1-800-555-0199", "5551234567", "555-123-4567x12"]
    rows = spark.createDataFrame([(n, f"call {form}, or not") for n, form in enumerate(forms + british + others)], "n int, text string")
    found = {r.n: r.private for r in pseudonymise(rows, "made up").collect()}
    digits = [re.sub(r"\D", "", re.sub(r" ?(x|ext).*", "", found[n].text[5:].split(",")[0])) for n in range(len(found))]
    assert all(found[n].kinds == ["phone"] and found[n].text != f"call {form}, or not" for n, form in enumerate(forms + british + others))
    assert len({d[-10:] for d in digits[:8]}) == 1 and len({d[-10:] for d in digits[8:12]}) == 1
    assert found[6].text.endswith("x12, or not") and found[0].text.startswith("call +1 ") and digits[0][1] in "23456789"
    plain = "In 1990 200 3000 people, 12 345 6789, order 1234567890."
    assert pseudonymise(spark.createDataFrame([(plain,)], "text string"), "made up").first().private.text == plain


def test_social_security_numbers_stay_valid(spark):
    rows = spark.range(600).selectExpr("concat(lpad(1 + id, 3, '0'), '-', lpad(1 + id % 99, 2, '0'), '-', lpad(1 + id * 7, 4, '0')) as text").where("text not like '666%'")
    found = [r.private.text for r in pseudonymise(rows, "made up").collect()]
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value) for value in found) and len({*found}) == len(found)
