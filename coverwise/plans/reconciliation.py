"""Card payment reconciliation.

Answers: for which clients do card settlements, gateway payments and the
sales ledger disagree over the last 35 days?  The pipeline is

    settlements (snapshot + same-day delta) -> signed, keyed settlement lines
    payment log  (snapshot + same-day delta) --^
    sales ledger (reconcilable codes)        -> signed ledger entries
    gateway extract -> payments table        -> settled gateway payments
    each side -> first N rows per client in numbered slots -> report row

All steps are lazy DataFrame functions; the report is one Spark plan.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.functions.columns import (
    MONEY,
    format_cell,
    full_name,
    integer_text,
    last_filled,
    shift_days,
    shift_months,
    signed_amount,
    slot_total,
    ts_lit,
)
from coverwise.operators.relational import (
    first_slots,
    newest_per_key,
    position_in_group,
    union_snapshot_delta,
)
from coverwise.plans.gateway import payments_from_extract
from coverwise.sources.store import saved
from coverwise.tables import Tables, day_column, not_before

DEFAULT_AS_OF = datetime(2025, 12, 31, 12, 0, 0)
HISTORY_DAYS = 365
WINDOW_DAYS = 35
LEDGER_HISTORY_MONTHS = 25
SETTLEMENT_SLOTS = 10
LEDGER_SLOTS = 15
GATEWAY_SLOTS = 10
# Merchant account, settled status and order-id prefix of card payments taken on the web.
MERCHANT_ACCOUNT = "cover_gbp"
SETTLED_STATUS = "settled"
ORDER_PREFIX = "ins-"
# Shown in a gateway cell whose payment carries no policy or quote reference.
NO_REFERENCE = "No Risk Key"


# ---------------------------------------------------------------- inputs
def _with_fresh_delta(rows: DataFrame, key: str, columns: list[str], as_of, days: int) -> DataFrame:
    """Snapshot rows of the last ``days`` (all, if ``as_of`` is None) plus delta rows that the snapshot lacks."""
    keep = F.lit(True) if as_of is None else not_before(rows, "transaction_at", shift_days(as_of, -days))
    read = [*columns, *[c for c in rows.columns if c == day_column("transaction_at")]]
    snapshot, delta = (rows.where(F.col("feed") == feed).select(*read) for feed in ("snapshot", "today"))
    return union_snapshot_delta(snapshot, delta, key, keep).select(*columns)


def combined_logs(payment_logs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payment log: snapshot rows of the last 365 days plus delta rows the snapshot lacks.

    Here and below, ``as_of`` None drops all date limits.
    """
    columns = ["log_id", "transaction_at", "risk_key", "quote_key", "renewal_seq", "amendment_seq"]
    return _with_fresh_delta(payment_logs, "log_id", columns, as_of, HISTORY_DAYS)


def combined_settlements(settlement_results: DataFrame, as_of=DEFAULT_AS_OF, days: int = HISTORY_DAYS) -> DataFrame:
    """Settlement lines: as the log, then only lines whose reference is an integer."""
    columns = ["settlement_id", "transaction_at", "amount", "refund", "reference"]
    merged = _with_fresh_delta(settlement_results, "settlement_id", columns, as_of, days)
    return merged.withColumn("ref_log_id", integer_text(F.col("reference"))).where(
        F.col("ref_log_id").isNotNull()
    )


def settlement_window(settlement_results: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Combined settlement lines dated within the last 35 days (both ends inclusive)."""
    lines = combined_settlements(settlement_results, as_of, WINDOW_DAYS)
    if as_of is None:
        return lines
    return lines.where(F.col("transaction_at").between(ts_lit(shift_days(as_of, -WINDOW_DAYS)), ts_lit(as_of)))


def one_quote_per_key(quote_records: DataFrame) -> DataFrame:
    """Each quote's latest extract row (then highest risk key, then highest client key)."""
    return newest_per_key(
        quote_records.select("quote_key", "loaded_at", "risk_key", "client_key"),
        ["quote_key"],
        [F.col("loaded_at"), F.col("risk_key"), F.col("client_key")],
    ).select("quote_key", "risk_key", "client_key")


def lines_with_client(lines: DataFrame, logs: DataFrame, risks: DataFrame, quote_records: DataFrame) -> DataFrame:
    """Settlement lines with the log row they refer to, its risk (else its quote's) and that one's client."""
    logs = logs.select(
        *[c for c in logs.columns if c not in ("transaction_at", "risk_key", "quote_key", "renewal_seq", "amendment_seq")],
        F.col("risk_key").alias("log_risk_key"), F.col("quote_key").alias("log_quote_key"),
        F.col("renewal_seq").alias("log_renewal_seq"), F.col("amendment_seq").alias("log_amendment_seq"),
    )
    risk = risks.select(F.col("risk_key").alias("r_risk_key"), F.col("client_key").alias("r_client_key"))
    quote = one_quote_per_key(quote_records).select(
        F.col("quote_key").alias("q_quote_key"), F.col("risk_key").alias("q_risk_key"),
        F.col("client_key").alias("q_client_key"),
    )
    return (
        lines.join(logs, lines["ref_log_id"] == logs["log_id"], "left")
        .join(risk, F.col("log_risk_key") == F.col("r_risk_key"), "left")
        .join(quote, F.col("log_quote_key") == F.col("q_quote_key"), "left")
        .withColumn("risk_key_", F.coalesce("r_risk_key", "q_risk_key"))
        .withColumn("renewal_seq_", F.coalesce("log_renewal_seq", F.lit(0)))
        .withColumn("amendment_seq_", F.coalesce("log_amendment_seq", F.lit(0)))
        .withColumn("client_key", F.coalesce("r_client_key", "q_client_key"))
    )


def settlements(settlement_results: DataFrame, payment_logs: DataFrame, risks: DataFrame,
                quote_records: DataFrame, policy_transactions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signed settlement lines of the last 35 days with risk, client, sequences and policy.

    The reference names a payment log row; the log gives the risk (else the
    quote's risk) and the sequences (else 0); the policy number is the
    smallest one on that risk and sequence, else the quote key as text.
    """
    keyed = lines_with_client(settlement_window(settlement_results, as_of), combined_logs(payment_logs, as_of), risks, quote_records)
    policy = policy_transactions.groupBy("risk_key", "renewal_seq", "amendment_seq").agg(
        F.min("policy_number").alias("p_policy_number")
    ).select(
        F.col("risk_key").alias("p_risk_key"), F.col("renewal_seq").alias("p_renewal_seq"),
        F.col("amendment_seq").alias("p_amendment_seq"), "p_policy_number",
    )
    with_policy = keyed.join(
        policy,
        (F.col("risk_key_") == F.col("p_risk_key"))
        & (F.col("renewal_seq_") == F.col("p_renewal_seq"))
        & (F.col("amendment_seq_") == F.col("p_amendment_seq")),
        "left",
    )
    return with_policy.select(
        "settlement_id",
        F.to_date("transaction_at").alias("transaction_date"),
        "amount",
        F.col("risk_key_").alias("risk_key"),
        F.col("renewal_seq_").cast("int").alias("renewal_seq"),
        F.col("amendment_seq_").cast("int").alias("amendment_seq"),
        "client_key",
        signed_amount(F.col("amount"), F.col("refund") == 1).alias("amount_signed"),
        F.coalesce("p_policy_number", F.col("q_quote_key").cast("string")).alias("policy_number"),
        "log_id",
    )


def ledger(sales_ledger: DataFrame, ledger_codes: DataFrame, policyholders: DataFrame,
           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signed ledger entries of reconcilable codes whose day lies in the last 35 days.

    The window is compared with the entry's day at midnight, so with a time of
    day in ``as_of`` the earliest day drops out.  Refund and contra codes are
    negated; a client unknown to the client table gets a NULL key.
    """
    history = sales_ledger
    if as_of is not None:
        day_start = F.to_date("entry_at").cast("timestamp_ntz")
        history = sales_ledger.where(F.col("entry_at") >= ts_lit(shift_months(as_of, -LEDGER_HISTORY_MONTHS))).where(
            not_before(sales_ledger, "entry_at", shift_days(as_of, -WINDOW_DAYS))
            & day_start.between(ts_lit(shift_days(as_of, -WINDOW_DAYS)), ts_lit(as_of)))
    codes = ledger_codes.where(F.col("reconcilable") == 1).select("ledger_code", "is_refund", "is_contra")
    entries = history.join(codes, "ledger_code", "inner")
    clients = policyholders.select(F.col("client_key").alias("known_client_key"))
    joined = entries.join(clients, entries["client_key"] == clients["known_client_key"], "left")
    negate = (F.col("is_refund") == 1) | (F.col("is_contra") == 1)
    return joined.select(
        "entry_id", "policy_number", "renewal_seq", "amendment_seq",
        F.to_date("entry_at").alias("entry_date"),
        signed_amount(F.col("amount"), negate).alias("amount_signed"),
        F.col("known_client_key").alias("client_key"),
    )


def web_reference_fields(metadata):
    """Fields of the web payment's JSON metadata, all as text; NULL on invalid JSON."""
    schema = (
        "RiskId string, RenewalSequence string, QuoteId string, PolicyNumber string, "
        "GatewayResponseData struct<TransactionId: string>"
    )
    return F.from_json(metadata, schema)


def settled_payments(extract: DataFrame) -> DataFrame:
    """The settled part of the payments table that loading ``extract`` builds; its keys hold the status, so the rest can go first."""
    return payments_from_extract(extract.where(F.col("status") == SETTLED_STATUS))


def settled_gateway_rows(payments: DataFrame, web_transactions: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Settled web card payments with client and metadata fields (no row number).

    ``payments`` is the loaded payments table (signed amounts).  A payment
    joins the web request whose id, prefixed, is its order id; the client is
    the policyholder with the request's customer key.
    """
    settled = payments.where(
        (F.col("merchant_account_id") == MERCHANT_ACCOUNT) & (F.col("status") == SETTLED_STATUS)
    ).select(F.col("id").alias("gateway_id"), "order_id", "amount", "created_at")
    web = web_transactions.select(
        F.concat(F.lit(ORDER_PREFIX), F.col("transaction_id").cast("string")).alias("web_order_id"),
        F.col("customer_key").alias("web_customer_key"),
        "metadata",
    )
    clients = policyholders.where(F.col("customer_key").isNotNull()).select(
        F.col("customer_key").alias("ph_customer_key"), "client_key"
    )
    joined = settled.join(web, settled["order_id"] == web["web_order_id"], "inner").join(
        clients, F.col("web_customer_key") == F.col("ph_customer_key"), "left"
    )
    meta = web_reference_fields(F.col("metadata"))
    return joined.select(
        "gateway_id", "client_key", "amount", "created_at",
        meta["RiskId"].alias("risk_id"), meta["RenewalSequence"].alias("renewal_sequence"),
        meta["QuoteId"].alias("quote_id"), "metadata",
        meta["GatewayResponseData"]["TransactionId"].alias("transaction_ref"),
        F.coalesce(meta["PolicyNumber"], meta["QuoteId"]).alias("policy_quote"),
    )


def gateway_payments(payments: DataFrame, web_transactions: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Settled gateway payments numbered 1..N by creation time, ties by gateway id.

    Only ids, times and a hash of each row are sorted; the rows themselves, with
    their metadata, are written once and take their number by a join.
    """
    rows = settled_gateway_rows(payments, web_transactions, policyholders)
    content = F.xxhash64(*rows.columns)
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_content", content), "gateway-payments")
    numbers = position_in_group(rows.select("_row", "created_at", "gateway_id", "_content"), [],
                                ["created_at", "gateway_id", "_content"], "position", row="_row")
    numbered = rows.join(numbers.select("_row", (F.col("position") + 1).alias("row_id")), "_row")
    return numbered.select(
        "gateway_id", "client_key", "amount", "created_at", "risk_id", "renewal_sequence", "quote_id",
        "metadata", "transaction_ref", "row_id", "policy_quote",
    )


def repair_keys(gateway: DataFrame, quote_records: DataFrame, policy_transactions: DataFrame,
                risks: DataFrame) -> DataFrame:
    """Re-derive each payment's risk id, then fill a missing client from that risk.

    The risk id is overwritten, even with NULL: the lowest risk key of the
    quote named in the metadata, else the lowest risk key of the policy
    number, else NULL.
    """
    by_quote = quote_records.groupBy("quote_key").agg(F.min("risk_key").alias("quote_risk_key"))
    by_policy = policy_transactions.where(F.col("policy_number").isNotNull()).groupBy("policy_number").agg(
        F.min("risk_key").alias("policy_risk_key")
    )
    risk_client = risks.select(F.col("risk_key").alias("rk"), F.col("client_key").alias("risk_client_key"))
    with_keys = (
        gateway.withColumn("_quote_key", integer_text(F.col("quote_id")))
        .join(by_quote, F.col("_quote_key") == by_quote["quote_key"], "left")
        .join(by_policy, F.col("policy_quote") == by_policy["policy_number"], "left")
        .withColumn("_risk", F.coalesce("quote_risk_key", "policy_risk_key"))
        .join(risk_client, F.col("_risk") == F.col("rk"), "left")
    )
    return with_keys.select(
        "gateway_id",
        F.coalesce("client_key", "risk_client_key").alias("client_key"),
        "amount", "created_at",
        F.col("_risk").cast("string").alias("risk_id"),
        "renewal_sequence", "quote_id", "metadata", "transaction_ref", "row_id", "policy_quote",
    )


# ---------------------------------------------------------------- slots
def _with_total(slotted: DataFrame, slots: int, total: str) -> DataFrame:
    return slotted.withColumn(total, slot_total([f"amount_{i}" for i in range(1, slots + 1)]))


def _slot_order(slots: int) -> list[str]:
    return (
        [f"amount_{i}" for i in range(1, slots + 1)]
        + [f"date_{i}" for i in range(1, slots + 1)]
        + [f"policy_{i}" for i in range(1, slots + 1)]
    )


def settlement_slots(lines: DataFrame, slots: int = SETTLEMENT_SLOTS) -> DataFrame:
    """Each client's first settlement lines (by settlement id) in numbered slots, plus their total."""
    slotted = first_slots(
        lines, "client_key", [F.col("settlement_id")],
        {"amount": F.col("amount_signed"), "date": F.col("transaction_date"), "policy": F.col("policy_number")},
        slots,
    )
    return _with_total(slotted, slots, "settlement_total").select(
        "client_key", *_slot_order(slots), "settlement_total"
    )


def ledger_slots(entries: DataFrame, slots: int = LEDGER_SLOTS) -> DataFrame:
    """Each client's first ledger entries (by entry id) in numbered slots, plus their total."""
    slotted = first_slots(
        entries, "client_key", [F.col("entry_id")],
        {"amount": F.col("amount_signed"), "date": F.col("entry_date"), "policy": F.col("policy_number")},
        slots,
    )
    return _with_total(slotted, slots, "ledger_total").select("client_key", *_slot_order(slots), "ledger_total")


def gateway_slots(gateway: DataFrame, slots: int = GATEWAY_SLOTS) -> DataFrame:
    """Each client's first settled gateway payments (by time, then id) in slots, plus their total."""
    slotted = first_slots(
        gateway, "client_key", [F.col("created_at"), F.col("gateway_id")],
        {"amount": F.col("amount"), "date": F.to_date("created_at"), "policy": F.col("policy_quote")},
        slots,
    )
    return _with_total(slotted, slots, "gateway_total").select("client_key", *_slot_order(slots), "gateway_total")


# ---------------------------------------------------------------- report
def report(settlement_days: DataFrame, a: DataFrame, b: DataFrame, g: DataFrame, policyholders: DataFrame,
           as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per client whose settlements and ledger need review.

    ``a``, ``b`` and ``g`` are the settlement, ledger and gateway slots;
    ``settlement_days`` holds the ``transaction_date`` of every settlement
    line in the window.  The
    settlement and ledger sides are full-joined on client; the gateway side
    attaches to the ledger side's client only, so a client without ledger
    entries shows no gateway payments.  ``d0`` is the earliest settlement
    day in the window: settlements from that day have no ledger day before
    them, so a client is kept when it has more than a single ``d0``
    settlement or any ledger entry, and when the ledger does not equal the
    settlements net of those made on ``d0``.
    """
    s_slots, l_slots, g_slots = SETTLEMENT_SLOTS, LEDGER_SLOTS, GATEWAY_SLOTS
    # Scalar subquery: evaluated once and used as a constant by every row.
    d0 = settlement_days.select(F.min("transaction_date")).scalar()

    def renamed(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(*[f"`{c}` AS `{prefix}{c}`" for c in df.columns])

    A, B, G = renamed(a, "a_"), renamed(b, "b_"), renamed(g, "g_")
    joined = (
        A.join(B, A["a_client_key"] == B["b_client_key"], "full")
        .join(G, B["b_client_key"] == G["g_client_key"], "left")
        .withColumn("d0", d0)
        .withColumn("client_key", F.coalesce("a_client_key", "b_client_key"))
        .where(F.col("client_key").isNotNull())
    )
    zero = "CAST(0 AS decimal(18,2))"
    S, L, T = (f"coalesce(a_settlement_total, {zero})", f"coalesce(b_ledger_total, {zero})",
               f"coalesce(g_gateway_total, {zero})")
    on_d0 = " + ".join(f"coalesce(CASE WHEN a_date_{i} = d0 THEN a_amount_{i} END, {zero})"
                       for i in range(1, s_slots + 1))
    review = (
        f"(a_date_2 IS NOT NULL OR b_date_1 IS NOT NULL OR a_date_1 <> d0) AND ({L} - {S}) <> -({on_d0})"
    )
    kept = joined.where(F.expr(review))
    clients = policyholders.select(
        F.col("client_key").alias("c_client_key"),
        full_name(F.col("title"), F.col("first_name"), F.col("surname")).alias("full_name"),
    )
    named = kept.join(clients, kept["client_key"] == clients["c_client_key"], "left")
    mismatch = f"CAST({L} - {S} - {T} AS decimal(18,2))"
    latest_a = last_filled([f"a_date_{i}" for i in range(1, s_slots + 1)])
    latest_b = last_filled([f"b_date_{i}" for i in range(1, l_slots + 1)])
    latest_g = last_filled([f"g_date_{i}" for i in range(1, g_slots + 1)])
    return named.select(
        F.expr(f"CAST(CASE WHEN {mismatch} = 0 THEN 1 ELSE 0 END AS int)").alias("reconciled"),
        ts_lit(as_of).alias("loaded_at"),
        "client_key",
        "full_name",
        *[format_cell(f"a_date_{i}", f"a_amount_{i}", f"a_policy_{i}", 10).alias(f"settlement_value_{i}")
          for i in range(1, s_slots + 1)],
        *[format_cell(f"b_date_{i}", f"b_amount_{i}", f"b_policy_{i}", 10).alias(f"ledger_value_{i}")
          for i in range(1, l_slots + 1)],
        *[format_cell(f"g_date_{i}", f"g_amount_{i}", f"g_policy_{i}", 11, NO_REFERENCE).alias(f"gateway_value_{i}")
          for i in range(1, g_slots + 1)],
        latest_a.alias("latest_settlement_date"),
        latest_b.alias("latest_ledger_date"),
        latest_g.alias("latest_gateway_date"),
        F.greatest(latest_a, latest_b).alias("latest_date"),
        F.col("a_settlement_total").alias("settlement_total"),
        F.col("b_ledger_total").alias("ledger_total"),
        F.col("g_gateway_total").alias("gateway_total"),
        F.expr(mismatch).alias("mismatch"),
    )


def unassigned_cases(audit: DataFrame, web_transactions: DataFrame, policyholders: DataFrame,
                     settlement_lines: DataFrame, application: str) -> DataFrame:
    """Audit rows of one application whose settlement has risk key 0, with the client attached.

    ``audit`` holds ``transaction_reference`` (a payment log id as text),
    ``correlation_id`` (a web transaction id) and ``application``.  The set of
    references is semi-joined, so audit rows are never multiplied.
    """
    zero_risk = settlement_lines.where(F.col("risk_key") == 0).select(
        F.col("log_id").cast("string").alias("transaction_reference")
    )
    web = web_transactions.select(F.col("transaction_id").alias("correlation_id"), "customer_key")
    clients = policyholders.select("customer_key", "client_key")
    cases = audit.where(F.col("application") == application).join(zero_risk, "transaction_reference", "left_semi")
    return cases.join(web, "correlation_id", "left").join(clients, "customer_key", "left").select(
        "transaction_reference", "correlation_id", "client_key"
    )


# ---------------------------------------------------------------- line by line
def line_matches(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair settlement lines with ledger entries of the same client, signed amount and day; one row per pair or single.

    Among those that agree, the lowest settlement id pairs with the lowest
    entry id, the next with the next, and the surplus stays single.  Both sides are ranked
    together over sorted ranges, so a client with any number of equal payments is spread over
    tasks, and a pair meets by its rank.  Rows without a client agree with nothing.
    """
    both = lines.select("client_key", F.col("amount_signed").alias("amount"), F.col("transaction_date").alias("day"),
                        F.lit(True).alias("settled"), F.col("settlement_id").alias("id")).unionByName(
        entries.select("client_key", F.col("amount_signed").alias("amount"), F.col("entry_date").alias("day"),
                       F.lit(False).alias("settled"), F.col("entry_id").alias("id")))
    key = ["client_key", "amount", "day"]
    ranked = position_in_group(both, [*key, "settled"], ["id"], "rank")
    # Ranks of rows without a client are replaced by the row itself, which nothing else shares.
    alone = F.when(F.col("client_key").isNull(), F.struct("settled", "id"))
    sides = [F.max(F.when(side, F.col("id"))).alias(name) for side, name in
             ((F.col("settled"), "settlement_id"), (~F.col("settled"), "entry_id"))]
    paired = ranked.groupBy(*key, "rank", alone.alias("alone")).agg(*sides)
    status = F.when(F.col("entry_id").isNull(), "settlement_only").when(F.col("settlement_id").isNull(), "ledger_only")
    return paired.select(status.otherwise("matched").alias("status"), "settlement_id", "entry_id", "client_key", "day", "amount")


# ---------------------------------------------------------------- queries over a folder of tables
def recon_line_matches(spark: SparkSession, base: str) -> DataFrame:
    """Every settlement line and ledger entry of the whole history, paired where they agree."""
    return line_matches(recon_settlements(spark, base, None), recon_ledger(spark, base, None))


def recon_unassigned_cases(spark: SparkSession, base: str, application: str = "WebAccount", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Web payments, by their audit rows, whose settlement names no risk."""
    t = Tables(spark, base)
    return unassigned_cases(t.payment_audits, t.web_transactions, t.policyholders, recon_settlements(spark, base, as_of), application)


def recon_combined_logs(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return combined_logs(Tables(spark, base).payment_logs, as_of)


def recon_combined_settlements(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return combined_settlements(Tables(spark, base).settlement_results, as_of)


def recon_settlements(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return settlements(t.settlement_results, t.payment_logs, t.risks, t.quote_records,
                       t.policy_transactions, as_of)


def recon_ledger(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return ledger(t.sales_ledger, t.ledger_codes, t.policyholders, as_of)


def recon_gateway_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return gateway_payments(settled_payments(t.gateway_transactions), t.web_transactions, t.policyholders)


def recon_repair_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return repair_keys(recon_gateway_payments(spark, base), t.quote_records, t.policy_transactions, t.risks)


def recon_settlement_slots(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement_slots(recon_settlements(spark, base, as_of))


def recon_ledger_slots(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ledger_slots(recon_ledger(spark, base, as_of))


def recon_gateway_slots(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return gateway_slots(settled_gateway_rows(settled_payments(t.gateway_transactions), t.web_transactions,
                                              t.policyholders))


def report_from_tables(t: Tables, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report over input tables ``t`` and an already loaded ``payments`` table."""
    lines = settlements(t.settlement_results, t.payment_logs, t.risks, t.quote_records,
                        t.policy_transactions, as_of)
    entries = ledger(t.sales_ledger, t.ledger_codes, t.policyholders, as_of)
    gateway = settled_gateway_rows(payments, t.web_transactions, t.policyholders)
    # The key lookups never add or drop settlement lines, so the earliest day
    # is taken from the windowed lines before them.
    days = settlement_window(t.settlement_results, as_of).select(F.to_date("transaction_at").alias("transaction_date"))
    return report(days, settlement_slots(lines), ledger_slots(entries), gateway_slots(gateway),
                  t.policyholders, as_of)


def recon_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flagship reconciliation report for ``as_of`` over the tables in ``base``."""
    t = Tables(spark, base)
    return report_from_tables(t, settled_payments(t.gateway_transactions), as_of)


def recon_gateway_only_clients(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients with settled gateway payments in the window but no settlement or ledger line.

    The report attaches gateway payments through the ledger side only, so
    these clients can never appear there; this lists them for follow-up.
    """
    t = Tables(spark, base)
    gateway = settled_gateway_rows(settled_payments(t.gateway_transactions), t.web_transactions,
                                   t.policyholders).where(
        F.col("client_key").isNotNull()
        & F.col("created_at").between(ts_lit(shift_days(as_of, -WINDOW_DAYS)), ts_lit(as_of))
    )
    seen = recon_settlements(spark, base, as_of).select("client_key").unionByName(
        recon_ledger(spark, base, as_of).select("client_key")
    ).where(F.col("client_key").isNotNull())
    alone = gateway.join(seen, "client_key", "left_anti")
    return alone.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY).alias("total"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
