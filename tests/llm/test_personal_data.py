"""Account and social security numbers are found whatever stands around them. All numbers are made up or taken from public examples."""

from sheetlake.llm import personal_data
from tests.llm.samples import documents


def masked(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]


def test_account_numbers_end_where_their_country_says(spark):
    texts = [
        "IBAN DE89370400440532013000 The account",
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF",
        "IBAN DE89 3704 0044 0532 0130 00 I pay",
        "NO93 8601 1117 947 A, MT84MALT011000012345MTLCAST001S B",
        "DE89370400440532013001 DE8937040044053201300",
    ]
    assert masked(spark, texts) == [
        "IBAN [IBAN] The account",
        "IBAN [IBAN] BIC COBADEFF",
        "IBAN [IBAN] I pay",
        "[IBAN] A, [IBAN] B",
        texts[4],
    ]


def test_social_security_numbers_share_their_context(spark):
    numbers = [f"{i}-45-6789" for i in range(100, 140)]
    far = " and so on" * 5
    texts = [
        "SSN: " + ", ".join(numbers),
        ", ".join(numbers) + " (SSN)",
        f"123-45-6789{far} 123-45-6780, ssn 123-45-6781{far} 123-45-6782",
        "part 123-45-6789, part 123-45-6780",
    ]
    assert masked(spark, texts) == [
        "SSN: " + ", ".join(["[SSN]"] * 40),
        ", ".join(["[SSN]"] * 40) + " (SSN)",
        f"123-45-6789{far} [SSN], ssn [SSN]{far} 123-45-6782",
        texts[3],
    ]
