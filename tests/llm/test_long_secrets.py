"""Secrets are replaced to their end. All secrets here are made up for the test."""

from gridspark.llm.pseudonyms import pseudonymise


def test_secrets_are_replaced_to_their_end(spark):
    secrets = ["k3y" * 700, "abCD1234+/x.y9==", "plain-old_one"]
    texts = [f"before api_key={secret}. After" for secret in secrets]
    found = [r.text for r in pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), "test key").collect()]
    for secret, text, old in zip(secrets, found, texts):
        value = text.removeprefix("before api_key=").removesuffix(". After")
        assert len(text) == len(old) and len(value) == len(secret)
        assert set(value) <= set("0123456789abcdef") and secret[-6:] not in text
