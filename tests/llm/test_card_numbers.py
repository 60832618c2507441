"""Card numbers next to other numbers. All numbers are made up or published for testing."""

from gridspark.llm import pseudonyms

CARD, PLAIN, SHORT = "4111 1111 1111 1111", "5555555555554444", "3782 822463 10005"


def test_cards_before_and_after_other_numbers_are_replaced(spark):
    texts = [f"{CARD} 12/27", f"{CARD} 12 27", f"{CARD} 123", f"{PLAIN} 123", f"{PLAIN}-12-27", f"{SHORT} 1234", f"{CARD} {PLAIN}",
             f"{PLAIN} {CARD}", f"{CARD} {CARD} 2027-01-31", f"12 {CARD}", f"in 2024 {PLAIN}", "6200 0000 0000 0000 000", f"7 {SHORT} 9"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, "k").collect()}
    for i, text in enumerate(texts):
        assert not any(card in found[i].text for card in (CARD, PLAIN, SHORT, "6200 0000 0000 0000")), (text, found[i].text)
        assert len(found[i].text) == len(text)
    assert found[0].text[:19] == found[2].text[:19] == found[9].text[3:] and found[2].text.endswith(" 123")
    assert [found[i].n_private for i in (0, 6, 7, 8)] == [1, 2, 2, 3]
