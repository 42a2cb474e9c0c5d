"""JSON wire formats of transactions and balances, as column expressions.

Decoding uses ``from_json`` with a fixed schema; nothing is inferred. Encoding
uses ``to_json`` over a struct whose fields are in wire order, so the text is
``{"field":value,...}`` with no spaces.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.schemas import (
    JSON_WRITE_OPTIONS,
    MONTH_FORMAT,
    Grain,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_once(parsed: Column) -> Column:
    """Yield a parsed payload from a one-element generator.

    The optimizer pushes filters on projected columns below the projection by
    copying the projected expression into the filter, which for a JSON parse
    would parse each record once per filter term. Filters on a generator's
    output stay above it, so each record is parsed exactly once. Use it as the
    only generator of a ``select``.
    """
    return F.explode(F.array(parsed))


@dataclass(frozen=True)
class Payload:
    """A kind of JSON object: the ``fields`` that are read, those that may be ``numbers``, and
    the ``steps`` that convert the read fields, each from the struct that the one before made."""

    fields: str
    numbers: tuple[str, ...]
    steps: tuple[Callable[[Column], Column], ...]


def _numbers_as_text(text: Column, names: tuple[str, ...]) -> Column:
    """Put the numbers of some fields in quotation marks, since a JSON parser would write them
    anew. A field's name in quotation marks with a colon never stands inside a JSON string,
    where the marks would follow a backslash."""
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    pattern = rf'("(?<!\\")(?:{"|".join(names)})"[ \t\r\n]*:[ \t\r\n]*)({number})(?=[ \t\r\n]*[,}}])'
    return F.regexp_replace(text, pattern, '$1"$2"')


def parse_payload(rows: DataFrame, text: Column, payload: Payload, name: str) -> DataFrame:
    """``rows`` with a column ``name`` of converted fields, null unless ``text`` is exactly one
    JSON object.

    The text is parsed as the first of two elements of an array. The second one holds a digest
    of the text, so neither a second object nor a closing bracket in the text goes unseen.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    others, read, mark = [F.col(f"`{c}`") for c in rows.columns], F.col(name), F.col(f"{name}_mark")
    # The text is made once, for its digest and for the parser.
    texts = rows.select(*others, text.alias(name)).select(
        *others, _numbers_as_text(read, payload.numbers).alias(name), F.xxhash64(name).cast("string").alias(f"{name}_mark")
    )
    marked = F.concat(F.lit("["), read, F.lit(',{"end of text":"'), mark, F.lit('"}]'))
    objects = F.from_json(marked, f"array<struct<{payload.fields},`end of text`:string>>", options)
    parsed = texts.select(*others, mark, parse_once(objects).alias(name))
    first, last = F.get(read, F.lit(0)), F.get(read, F.lit(1))
    alone = (F.size(read) == 2) & (last["end of text"] == mark) & first.isNotNull()
    # One step to an operator: the JVM never compiles very long methods, and all steps in one
    # expression would make one.
    parsed = parsed.select(*others, parse_once(F.when(alone, first)).alias(name))
    for step in payload.steps:
        parsed = parsed.select(*others, parse_once(F.when(F.col(name).isNotNull(), step(F.col(name)))).alias(name))
    return parsed


def _text_or_number(value: Column) -> Column:
    """The text of a JSON string or number; null for other kinds of value."""
    nested = F.schema_of_variant(value).rlike("^(OBJECT|ARRAY|BOOLEAN|VOID)")
    return F.when(~nested, F.variant_get(value, "$", "string"))


def _number(text: Column) -> Column:
    """``text`` if it is a number."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?$"), text)


def _whole_part(number: Column) -> Column:
    """The part of a number's text before the decimal point as ``decimal(20,0)``, exact for any
    number of digits and with exponents; null if it needs more than 20 digits."""
    parts = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)$"
    sign, before, after, power = (F.regexp_extract(number, parts, k) for k in (1, 2, 3, 4))
    moved = F.concat(sign, F.rpad(F.concat(before, after), F.length(before) + power.try_cast("int"), "0"))
    whole = F.when(number.rlike("[eE]"), moved).otherwise(F.substring_index(number, ".", 1))
    return F.concat(whole, F.lit(".0")).try_cast("decimal(20,0)")  # a number even without a digit before the point


def wall_clock(text: Column) -> Column:
    """A time written exactly as ``yyyy-MM-dd HH:mm:ss``; null for other text and for days
    that don't exist."""
    shaped = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    return F.when(shaped, text).try_cast("timestamp_ntz")


def _check_transaction(tx: Column) -> Column:
    return F.struct(
        tx["transactionId"].alias("transactionId"),
        wall_clock(tx["date"]).alias("date"),
        _text_or_number(tx["accountId"]).alias("accountId"),
        _number(tx["amount"]).alias("amount"),
        tx["date"].isNotNull().alias("has_date"),
        (tx["accountId"].isNotNull() & ~F.is_variant_null(tx["accountId"])).alias("has_account"),
        tx["amount"].isNotNull().alias("has_amount"),
    )


def _convert_amount(tx: Column) -> Column:
    kept = ("transactionId", "date", "accountId", "has_date", "has_account", "has_amount")
    return F.struct(
        *(tx[name].alias(name) for name in kept),
        tx["amount"].try_cast("decimal(38,18)").alias("amount"),
        _whole_part(tx["amount"]).alias("whole"),
    )


#: Transactions. Converted fields are null where the payload's value doesn't convert;
#: ``has_date``, ``has_account`` and ``has_amount`` tell whether it gives one. Amounts may be
#: numbers or numeric strings, account ids strings or numbers, which keep their text. The
#: amount is rounded to 18 decimals; ``whole`` is its exact part before the decimal point.
TRANSACTION = Payload(
    "transactionId:string,date:string,accountId:variant,amount:string", ("accountId", "amount"), (_check_transaction, _convert_amount)
)


def transaction_is_valid(tx: Column) -> Column:
    """True when a payload is one object with an amount, an account id and, if it has a
    date, a well-formed one."""
    ok = tx["amount"].isNotNull() & tx["accountId"].isNotNull() & (~tx["has_date"] | tx["date"].isNotNull())
    return F.coalesce(ok, F.lit(False))


def or_fail(value: Column, ok: Column, message: Column | str) -> Column:
    """``value`` where ``ok`` holds; otherwise the query fails with ``message``.

    Placing the check inside a column that the query uses keeps it from being
    pruned, and keeps the JSON parse that feeds it evaluated once.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(ok, value).otherwise(F.raise_error(msg))


def encode_transaction(
    transaction_id: Column | str = "transaction_id",
    ts: Column | str = "ts",
    account_id: Column | str = "account_id",
    amount: Column | str = "amount",
) -> Column:
    """JSON text of a transaction: transactionId, date, accountId, amount.

    The date is written as ``yyyy-MM-dd HH:mm:ss``; fractions of a second are
    dropped, not rounded. A missing transaction id is written as ``null``. The
    amount is written with the scale of its decimal type.
    """
    return F.to_json(
        F.struct(
            _col(transaction_id).alias("transactionId"),
            _col(ts).alias("date"),
            _col(account_id).alias("accountId"),
            _col(amount).alias("amount"),
        ),
        JSON_WRITE_OPTIONS,
    )


def encode_balance(grain: Grain) -> Column:
    """JSON text of a balance of ``grain`` from columns account_id, period and
    rewards_point: ``{"accountId":…,["date"|"month":…,]"rewardsPoint":…}``."""
    fields = [F.col("account_id").alias("accountId")]
    if grain.period:
        fields.append(F.col(grain.period).alias(grain.json_period))
    fields.append(F.col("rewards_point").alias("rewardsPoint"))
    return F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS)


def balance_payload(grain: Grain) -> Payload:
    """Published balances of ``grain``. A field that doesn't convert is null."""

    def convert(balance: Column) -> Column:
        point = balance["rewardsPoint"]
        found = [
            _text_or_number(balance["accountId"]).alias("accountId"),
            F.when(point.rlike("^-?[0-9]+$"), point).try_cast("long").alias("rewardsPoint"),
        ]
        if grain.period == "date":
            day = balance["date"]
            found.append(F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day).try_cast("date").alias("date"))
        elif grain.period:
            found.append(balance[grain.json_period].alias(grain.json_period))
        return F.struct(*found)

    period = f",{grain.json_period}:string" if grain.period else ""
    return Payload(f"accountId:variant,rewardsPoint:string{period}", ("accountId", "rewardsPoint"), (convert,))


def balance_is_valid(parsed: Column, grain: Grain) -> Column:
    """True when every field of a parsed balance is present and well formed."""
    ok = parsed.isNotNull() & parsed["accountId"].isNotNull() & parsed["rewardsPoint"].isNotNull()
    if grain.period == "date":
        ok = ok & parsed["date"].isNotNull()
    elif grain.period == "month":
        ok = ok & F.try_to_date(parsed["month"], MONTH_FORMAT).isNotNull()
    return F.coalesce(ok, F.lit(False))
