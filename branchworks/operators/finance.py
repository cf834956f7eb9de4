"""Back-office finance: check register export, new and duplicate customers, receipts.

Duplicate-customer search never compares all pairs inside a block. Phone
matches are equi-joins on a normalised phone key. Name matches (same postal
code, names within ``max_edits`` edits) use segment blocking: split one name
into ``max_edits + 1`` segments; any name within that many edits contains one
of them unchanged, at a position shifted by at most ``max_edits``. Joining on
(postal code, length, segment number, segment text) finds every such pair and
only rarely a pair that then fails the exact distance check.

Near-duplicate names (Jaccard similarity of 3-gram sets) use prefix
filtering: order each name's grams from rarest to commonest; two sets with
Jaccard >= t share a gram within their first |x| - ceil(t|x|) + 1 grams, so a
join on those prefix grams finds every qualifying pair without pairing the
members of common grams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchworks.functions.common import flag_is, ntz_lit, parse_columns, select_typed
from branchworks.functions.components import connected_components
from branchworks.functions.ordered import bucketed_running_sum
from branchworks.session import cut_lineage
from branchworks.sources.csv_export import read_csv, write_csv

CHECK_COLUMNS = parse_columns(
    "bank_account string, check_no bigint, check_date timestamp_ntz, amount decimal(19,2), "
    "payee_id bigint, payee_name string, void_flag string"
)
INCREMENTAL_CHECK_COLUMNS = CHECK_COLUMNS + [("export_batch", "bigint")]
NEW_CUSTOMER_COLUMNS = parse_columns(
    "id bigint, name string, phys_city string, phys_state string, phys_postal_code string, "
    "central_phone_number string, date_created timestamp_ntz, created_by string, delete_flag string"
)
DUPLICATE_COLUMNS = parse_columns(
    "id_a bigint, id_b bigint, name_a string, name_b string, match_phone boolean, "
    "match_name boolean, name_distance int"
)
REPORT_COLUMNS = parse_columns(
    "section string, id bigint, name string, date_created timestamp_ntz, other_id bigint, "
    "other_name string, match_phone boolean, match_name boolean"
)
NEAR_DUPLICATE_COLUMNS = parse_columns("id_a bigint, id_b bigint, similarity double")
RECEIPT_COLUMNS = parse_columns(
    "requested_invoice_no string, receipt_no bigint, paid_at timestamp_ntz, payment_method string, "
    "receipt_amount decimal(19,2), customer_id bigint, invoice_no string, invoice_date timestamp_ntz, "
    "total_amount decimal(19,2), applied_amount decimal(29,2)"
)
UNAPPLIED_COLUMNS = parse_columns(
    "receipt_no bigint, customer_id bigint, paid_at timestamp_ntz, payment_method string, "
    "receipt_amount decimal(19,2), applied_total decimal(29,2), unapplied decimal(30,2), "
    "invoice_count bigint"
)
STATEMENT_COLUMNS = parse_columns(
    "customer_id bigint, customer_name string, invoice_no string, invoice_date timestamp_ntz, days_old int, "
    "balance decimal(20,2), from_account decimal(38,2), due decimal(38,2)"
)
MERGE_COLUMNS = parse_columns(
    "customer_id bigint, survivor_id bigint, group_size bigint, order_count bigint, invoice_count bigint, balance decimal(38,2)"
)

DEFAULT_MAX_EDITS = 2
DEFAULT_SIMILARITY = 0.7
GRAM = 3
def _day(value: dt.date | dt.datetime) -> Column:
    day = value.date() if isinstance(value, dt.datetime) else value
    return ntz_lit(dt.datetime(day.year, day.month, day.day))


def checks_from(ap_checks: DataFrame, start_date: dt.date) -> DataFrame:
    """Checks dated on or after ``start_date``, voided ones included."""
    return select_typed(ap_checks.filter(F.col("check_date") >= _day(start_date)), CHECK_COLUMNS)


def write_check_register(checks: DataFrame, path: str, partitions: int) -> None:
    """Write one CSV file set per bank account, rows ordered by check number.

    Rows are range-partitioned on (account, check number) and sorted in each
    task, so a large account is spread over several files whose names follow
    check-number order, instead of one task holding the whole account.
    """
    ordered = checks.repartitionByRange(partitions, "bank_account", "check_no").sortWithinPartitions(
        "bank_account", "check_no"
    )
    write_csv(ordered, path, ["bank_account"])


def read_check_register(spark, path: str, columns=CHECK_COLUMNS) -> DataFrame:
    return read_csv(spark, path, columns)


def customers(address_book: DataFrame) -> DataFrame:
    return address_book.filter(F.col("kind") == "customer")


def month_window(as_of: dt.date) -> tuple[Column, Column]:
    """[first day of the previous month, first day of ``as_of``'s month)."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    this_month = dt.date(day.year, day.month, 1)
    prev = dt.date(this_month.year - (this_month.month == 1), 12 if this_month.month == 1 else this_month.month - 1, 1)
    return _day(prev), _day(this_month)


def is_new(as_of: dt.date) -> Column:
    start, end = month_window(as_of)
    return (F.col("date_created") >= start) & (F.col("date_created") < end)


def new_customers(address_book: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer accounts created in the calendar month before ``as_of``."""
    return select_typed(customers(address_book).filter(is_new(as_of)), NEW_CUSTOMER_COLUMNS)


def phone_key(col: Column) -> Column:
    """Digits before any extension; a leading 1 dropped from 11 digits; under 10 digits gives NULL."""
    digits = F.regexp_replace(F.split(col, "[xX]", 2).getItem(0), r"[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(digits) >= 10, digits)


def name_key(col: Column) -> Column:
    """Lower case, trimmed, inner white-space runs made one space."""
    return F.trim(F.regexp_replace(F.lower(col), r"\s+", " "))


def postal_key(col: Column) -> Column:
    """Trimmed postal code; blank gives NULL so it never matches."""
    k = F.trim(col)
    return F.when(F.length(k) > 0, k)


def keyed_customers(address_book: DataFrame, as_of: dt.date) -> DataFrame:
    return customers(address_book).select(
        "id", "name", "date_created", is_new(as_of).alias("is_new"),
        phone_key(F.col("central_phone_number")).alias("phone"),
        name_key(F.col("name")).alias("nk"),
        postal_key(F.col("phys_postal_code")).alias("postal"),
    ).withColumn("nlen", F.length("nk"))


def _segments(length: Column, pieces: int):
    """Start (0-based) and length of segment ``i`` when a string of ``length`` is cut in ``pieces``."""
    base = F.floor(length / pieces).cast("int")
    extra = (length - base * pieces).cast("int")
    short = pieces - extra

    def start(i: Column) -> Column:
        return F.when(i < short, i * base).otherwise(short * base + (i - short) * (base + 1))

    def size(i: Column) -> Column:
        return F.when(i < short, base).otherwise(base + 1)

    return start, size


def name_candidates(keyed: DataFrame, max_edits: int) -> DataFrame:
    """Pairs (new customer, other customer) with equal postal keys that may be within ``max_edits``.

    Every customer is indexed by its segments; each new customer probes with
    the substrings that could equal a segment of a name within ``max_edits``.
    """
    pieces = max_edits + 1
    with_postal = keyed.filter(F.col("postal").isNotNull())
    index = with_postal.select("id", "postal", "nk", "nlen", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("seg"))
    start, size = _segments(F.col("nlen"), pieces)
    index = index.select(
        F.col("id").alias("id_s"), "postal", F.col("nlen").alias("slen"), "seg",
        F.substr(F.col("nk"), start(F.col("seg")) + 1, size(F.col("seg"))).alias("piece"),
    )
    probe = (
        with_postal.filter("is_new")
        .select("id", "postal", "nk", "nlen",
                F.explode(F.sequence(F.greatest(F.col("nlen") - max_edits, F.lit(0)), F.col("nlen") + max_edits)).alias("slen"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("seg"))
        .select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift"))
    )
    pstart, psize = _segments(F.col("slen"), pieces)
    probe = probe.select(
        F.col("id").alias("id_t"), "postal", "slen", "seg", "nlen",
        (pstart(F.col("seg")) + F.col("shift")).alias("_pos"), psize(F.col("seg")).alias("_len"), "nk",
    ).filter((F.col("_pos") >= 0) & (F.col("_pos") + F.col("_len") <= F.col("nlen"))).select(
        "id_t", "postal", "slen", "seg", F.substr(F.col("nk"), F.col("_pos") + 1, F.col("_len")).alias("piece")
    )
    pairs = probe.join(index, ["postal", "slen", "seg", "piece"], "inner").filter(F.col("id_s") != F.col("id_t"))
    return pairs.select(F.col("id_t").alias("id_x"), F.col("id_s").alias("id_y")).distinct()


def phone_candidates(keyed: DataFrame) -> DataFrame:
    """Pairs (new customer, other customer) with equal phone keys."""
    phones = keyed.filter(F.col("phone").isNotNull()).select("id", "phone")
    new = keyed.filter(F.col("is_new") & F.col("phone").isNotNull()).select(F.col("id").alias("id_x"), "phone")
    return new.join(phones.withColumnRenamed("id", "id_y"), "phone").filter(F.col("id_x") != F.col("id_y")).select(
        "id_x", "id_y"
    )


def duplicate_customers(address_book: DataFrame, as_of: dt.date, max_edits: int = DEFAULT_MAX_EDITS) -> DataFrame:
    """Pairs involving a new customer that share a phone, or a postal code and a similar name."""
    keyed = keyed_customers(address_book, as_of)
    cands = phone_candidates(keyed).unionByName(name_candidates(keyed, max_edits))
    pairs = cands.select(F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b")).distinct()
    attrs = keyed.select("id", "name", "phone", "nk", "postal")
    a = attrs.select(*[F.col(c).alias(f"{c}_a") for c in attrs.columns])
    b = attrs.select(*[F.col(c).alias(f"{c}_b") for c in attrs.columns])
    joined = pairs.join(a, "id_a").join(b, "id_b")
    same_postal = F.coalesce(F.col("postal_a") == F.col("postal_b"), F.lit(False))
    distance = F.when(same_postal, F.levenshtein("nk_a", "nk_b"))
    out = joined.select(
        "id_a", "id_b", "name_a", "name_b",
        F.coalesce(F.col("phone_a") == F.col("phone_b"), F.lit(False)).alias("match_phone"),
        F.coalesce(distance <= max_edits, F.lit(False)).alias("match_name"),
        distance.alias("name_distance"),
    ).filter(F.col("match_phone") | F.col("match_name"))
    return select_typed(out, DUPLICATE_COLUMNS)


def new_customer_report(address_book: DataFrame, as_of: dt.date, max_edits: int = DEFAULT_MAX_EDITS) -> DataFrame:
    """The month's new accounts and their possible duplicates in one table."""
    new = new_customers(address_book, as_of).select(
        F.lit("new").alias("section"), "id", "name", "date_created"
    )
    dups = duplicate_customers(address_book, as_of, max_edits)
    created = customers(address_book).select(F.col("id").alias("id_a"), "date_created")
    dup_rows = dups.join(created, "id_a", "left").select(
        F.lit("duplicate").alias("section"), F.col("id_a").alias("id"), F.col("name_a").alias("name"),
        "date_created", F.col("id_b").alias("other_id"), F.col("name_b").alias("other_name"),
        "match_phone", "match_name",
    )
    return select_typed(new, REPORT_COLUMNS).unionByName(select_typed(dup_rows, REPORT_COLUMNS))


def duplicate_account_groups(address_book: DataFrame, max_edits: int = DEFAULT_MAX_EDITS) -> DataFrame:
    """``customer_id``, ``survivor_id`` and ``group_size`` of every live account that has duplicates.

    Accounts are linked if their names are within ``max_edits`` edits and their phones or postal codes
    match; links chain. Accounts that share a name and a phone or postal code are tied to one of them, and
    only different names are compared, so a large group of copies never makes all its pairs. The oldest
    account of a group stays.
    """
    live = customers(address_book).filter(~flag_is(F.col("delete_flag"), "Y"))
    shared = F.explode(F.array_compact(F.array(
        F.concat(F.lit("phone "), phone_key(F.col("central_phone_number"))),
        F.concat(F.lit("postal "), postal_key(F.col("phys_postal_code"))),
    )))
    accounts = live.select(F.col("id"), name_key(F.col("name")).alias("nk"), shared.alias("postal"))
    names = cut_lineage(accounts.groupBy("postal", "nk").agg(F.min("id").alias("id")).withColumns({
        "nlen": F.length("nk"), "is_new": F.lit(True),
    }))
    # One node for each place and name: an account may stand for several of them.
    node = F.xxhash64("postal", "nk").alias("node")
    nodes = names.select(node, "nk", "id", "postal", "nlen", "is_new")
    pairs = name_candidates(nodes.drop("id").withColumnRenamed("node", "id"), max_edits).filter("id_x < id_y")
    ends = nodes.select("node", "nk", "id")
    pairs = pairs.join(ends.toDF("id_x", "nk_x", "a"), "id_x").join(ends.toDF("id_y", "nk_y", "b"), "id_y")
    close = pairs.filter(F.levenshtein("nk_x", "nk_y", max_edits) >= 0).select("a", "b")
    same = accounts.join(names.select("postal", "nk", F.col("id").alias("a")), ["postal", "nk"]).select("a", F.col("id").alias("b"))
    roots = connected_components(close.unionByName(same))
    grouped = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    grouped = grouped.join(live.select(F.col("id").alias("node"), "date_created"), "node")
    groups = grouped.groupBy("root").agg(F.min(F.struct("date_created", "node"))["node"].alias("survivor_id"), F.count("*").alias("group_size"))
    return grouped.join(groups, "root").select(F.col("node").alias("customer_id"), "survivor_id", "group_size")


def customer_account_merge(groups: DataFrame, order_headers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each account of ``duplicate_account_groups`` with the orders, invoices and balance it holds."""
    orders = order_headers.groupBy("customer_id").agg(F.count("*").alias("order_count"))
    owed = F.col("total_amount") - F.coalesce("amount_paid", F.lit(0).cast("decimal(19,2)"))
    bills = invoices.groupBy("customer_id").agg(F.count("*").alias("invoice_count"), F.sum(owed).alias("balance"))
    merged = groups.join(orders, "customer_id", "left").join(bills, "customer_id", "left")
    return select_typed(merged.withColumns({
        c: F.coalesce(c, F.lit(0)) for c in ("order_count", "invoice_count", "balance")
    }), MERGE_COLUMNS)


def moved_to_survivors(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Orders or invoices with merged accounts' ids replaced by those of the accounts that stay."""
    moved = groups.filter("customer_id <> survivor_id").select("customer_id", "survivor_id")
    out = rows.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
    return out.select(rows.columns)


def without_merged_accounts(address_book: DataFrame, groups: DataFrame) -> DataFrame:
    """The address book with merged accounts marked as deleted."""
    gone = groups.filter("customer_id <> survivor_id").select(F.col("customer_id").alias("id"), F.lit("Y").alias("_gone"))
    out = address_book.join(gone, "id", "left").withColumn("delete_flag", F.coalesce("_gone", "delete_flag"))
    return out.select(address_book.columns)


def name_grams(nk: Column) -> Column:
    """Distinct 3-code-point substrings of a name key (the whole key if shorter)."""
    n = F.length(nk)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - (GRAM - 1), F.lit(1))), lambda i: F.substr(nk, i, F.lit(GRAM)))
    return F.array_distinct(F.when(n < GRAM, F.array(nk)).otherwise(grams))


def near_duplicate_customer_names(
    address_book: DataFrame, as_of: dt.date, threshold: float = DEFAULT_SIMILARITY
) -> DataFrame:
    """Pairs involving a new customer whose name-key 3-gram sets have Jaccard >= ``threshold``."""
    keyed = keyed_customers(address_book, as_of).select("id", "is_new", name_grams(F.col("nk")).alias("grams"))
    exploded = keyed.select("id", "is_new", "grams", F.explode("grams").alias("gram"))
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    ranked = exploded.join(freq, "gram")
    size = F.size("grams")
    prefix_len = size - F.ceil(F.lit(threshold) * size - F.lit(1e-9)) + 1
    w = Window.partitionBy("id").orderBy("_df", "gram")
    prefix = ranked.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= prefix_len).select(
        "id", "is_new", "gram"
    )
    new = prefix.filter("is_new").select(F.col("id").alias("id_x"), "gram")
    every = prefix.select(F.col("id").alias("id_y"), "gram")
    pairs = new.join(every, "gram").filter(F.col("id_x") != F.col("id_y")).select(
        F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b")
    ).distinct()
    sets = keyed.select("id", "grams")
    joined = pairs.join(sets.select(F.col("id").alias("id_a"), F.col("grams").alias("ga")), "id_a").join(
        sets.select(F.col("id").alias("id_b"), F.col("grams").alias("gb")), "id_b"
    )
    inter = F.size(F.array_intersect("ga", "gb"))
    union = F.size(F.array_union("ga", "gb"))
    out = joined.select("id_a", "id_b", (inter / union).alias("similarity")).filter(F.col("similarity") >= threshold)
    return select_typed(out, NEAR_DUPLICATE_COLUMNS)


def payment_elements(invoices: DataFrame) -> DataFrame:
    """One row per cash-receipt application on an invoice."""
    return invoices.select(
        "invoice_no", "customer_id", "invoice_date", "total_amount", F.explode("payments").alias("p")
    ).select("invoice_no", "customer_id", "invoice_date", "total_amount", "p.*")


def payment_receipts(invoices: DataFrame, invoice_no: str | None = None) -> DataFrame:
    """For each requested invoice, its latest receipt and every invoice that receipt paid."""
    elements = payment_elements(invoices)
    requested = elements if invoice_no is None else elements.filter(F.col("invoice_no") == F.lit(invoice_no))
    chosen = requested.groupBy("invoice_no").agg(
        F.max(F.struct("paid_at", "receipt_no", "payment_method", "receipt_amount", "customer_id")).alias("_r")
    ).select(F.col("invoice_no").alias("requested_invoice_no"), "_r.*")
    if invoice_no is not None:
        # One requested invoice: only its chosen receipt's applications matter.
        elements = elements.join(chosen.select("receipt_no"), "receipt_no", "left_semi")
    paid = elements.groupBy("receipt_no", "invoice_no").agg(
        F.max("invoice_date").alias("invoice_date"),
        F.max("total_amount").alias("total_amount"),
        F.sum("applied_amount").alias("applied_amount"),
    )
    out = chosen.join(paid, "receipt_no", "inner")
    return select_typed(out, RECEIPT_COLUMNS)


def unapplied_receipts(invoices: DataFrame) -> DataFrame:
    """Receipts holding more money than they applied to invoices."""
    elements = payment_elements(invoices)
    agg = elements.groupBy("receipt_no").agg(
        F.min(F.struct("invoice_no", "paid_at", "payment_method", "receipt_amount", "customer_id")).alias("_first"),
        F.sum("applied_amount").alias("applied_total"),
        F.count_distinct("invoice_no").alias("invoice_count"),
    )
    out = agg.select(
        "receipt_no", "_first.customer_id", "_first.paid_at", "_first.payment_method", "_first.receipt_amount",
        "applied_total", (F.col("_first.receipt_amount") - F.col("applied_total")).alias("unapplied"), "invoice_count",
    ).filter(F.col("unapplied") > 0)
    return select_typed(out, UNAPPLIED_COLUMNS)


def open_invoice_statements(invoices: DataFrame, address_book: DataFrame, as_of: dt.date) -> DataFrame:
    """Each open invoice with its age, and what the customer's money on account leaves of it.

    Money on account is what receipts hold beyond the invoices they paid, and what was paid too much on other
    invoices. It settles the oldest invoices first. Settled ones stay listed, so that the money can be posted.
    """
    money, zero = "decimal(38,2)", F.lit(0).cast("decimal(38,2)")
    rows = invoices.select(
        "customer_id", "invoice_no", "invoice_date",
        (F.col("total_amount") - F.coalesce("amount_paid", F.lit(0).cast("decimal(19,2)"))).alias("balance"),
    )
    overpaid = rows.filter("balance < 0").select("customer_id", (-F.col("balance")).cast(money).alias("_money"))
    unapplied = unapplied_receipts(invoices).select("customer_id", F.col("unapplied").cast(money).alias("_money"))
    account = overpaid.unionByName(unapplied).groupBy("customer_id").agg(F.sum("_money").cast(money).alias("_account"))
    rows = bucketed_running_sum(
        rows.filter("balance > 0"), ["customer_id"], "invoice_date", ["invoice_no"], F.col("balance").cast(money), "_until"
    )
    names = address_book.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    rows = rows.join(account, "customer_id", "left").join(names, "customer_id", "left")
    left = F.coalesce("_account", zero) - (F.col("_until") - F.col("balance"))
    rows = rows.withColumn("from_account", F.greatest(F.least(left, F.col("balance")), zero).cast(money))
    return select_typed(rows.withColumns({
        "due": F.col("balance") - F.col("from_account"),
        "days_old": F.datediff(F.to_date(ntz_lit(as_of)), F.to_date("invoice_date")),
    }), STATEMENT_COLUMNS)
