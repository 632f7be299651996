"""A copy of the flat log table that can be shared outside the team.

Persons, access tokens and addresses become pseudonyms.  They are computed from
the text and a secret, so they are the same on every day and in every run, and
counts and joins on them still work.  Nobody can compute them without the secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import scalars as S
from tollgate.schemas import DAY_COLUMN

PERSON_LETTERS = "ΓΔΘΛΞΠΣΦΨΩ"  # one for each digit; client ids have no Greek capitals
ROUNDS = 8


def _keyed_hash(text: Column, secret: str, purpose: str) -> Column:
    """64 hexadecimal digits that depend on the secret; hashed twice, so that none can be continued from another."""
    key = F.lit(f"{len(purpose)}:{purpose}:{secret}:")
    return F.sha2(F.concat(key, F.sha2(F.concat(key, text), 256)), 256)


def pseudonym(text: str, secret: str, mark: str) -> Column:
    """`mark` and a keyed hash; placeholders and NULL stay."""
    return F.when(S.is_missing_text(text), F.col(text)).otherwise(F.concat(F.lit(mark), _keyed_hash(F.col(text), secret, text)))


def person_pseudonym(client: str, secret: str) -> Column:
    """Nine letters for a nine-digit person id; other client ids stay.

    The id's first four and last five digits are shifted in turn by a keyed hash
    of each other.  Each step can be undone, so no two persons share a pseudonym.
    """
    digits = F.col(client)
    first, last = F.substring(digits, 1, 4).cast("long"), F.substring(digits, 5, 5).cast("long")
    halves = F.struct(first.alias("a"), last.alias("b"))

    def turn(h: Column, number: Column) -> Column:
        shift = lambda other: F.conv(F.substring(_keyed_hash(F.concat_ws("-", number.cast("string"), other.cast("string")), secret, client), 1, 12), 16, 10).cast("long")
        return F.when(number % 2 == 0, F.struct(((h["a"] + shift(h["b"])) % 10_000).alias("a"), h["b"].alias("b"))).otherwise(
            F.struct(h["a"].alias("a"), ((h["b"] + shift(h["a"])) % 100_000).alias("b"))
        )

    mixed = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda h: F.concat(F.lpad(h["a"].cast("string"), 4, "0"), F.lpad(h["b"].cast("string"), 5, "0")))
    return F.when(digits.rlike(r"^[0-9]{9}\z"), F.translate(mixed, "0123456789", PERSON_LETTERS)).otherwise(digits)


def masked_logs(flat: DataFrame, secret: str) -> DataFrame:
    """Rows of the flat table with pseudonyms; numbers in request paths become {id}."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    changed = {
        "num_ende_ip_clie_orig": pseudonym("num_ende_ip_clie_orig", secret, "ip-"),
        "cod_idt_tokn_aces_apli_autz": pseudonym("cod_idt_tokn_aces_apli_autz", secret, "token-"),
        "cod_idef_clie_gerd": person_pseudonym("cod_idef_clie_gerd", secret),
        **{c: F.regexp_replace(c, r"(?<![^/])[0-9]+(?![^/])", "{id}") for c in ("nom_rota_api_gtwy", "nom_base_url_api")},
    }
    return flat.withColumns(changed)


def share_masked_logs(flat: DataFrame, secret: str, path: str) -> DataFrame:
    """Writes the copy as a table of its own, partitioned by day, and returns it."""
    masked_logs(flat, secret).hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(path)
    return flat.sparkSession.read.parquet(path).select(flat.columns)
