"""Job entry points ``job(spark, base, **params) -> DataFrame``.

``base`` is the folder holding one ``<table>.parquet`` per operational
table.  Parameters default to the packaged reporting date; pass ``as_of``
explicitly in production.  Tables with repeated extract rows (donation,
audit_log) are read once per key.

Jobs that change tables publish them together in a store (``sources.publish``)
in the folder ``out``, a new one below the checkpoint root when not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.operators import accounts, billing, ledger, listings, maintenance, postings, quality, rankings, replay, reports, supply, trends
from haemoflow.policy import DEFAULT_AS_OF, DEFAULT_AS_OF_TS, POLICY
from haemoflow.session import new_run_dir
from haemoflow.sources import backup, load, views
from haemoflow.sources.publish import Run, Store
from haemoflow.sources.schemas import TABLES
from haemoflow.sources.tables import Tables, once
from haemoflow.streaming import admissions, audit_activity, lockouts, stock, windows


def _t(spark: SparkSession, base: str) -> Tables:
    # The tables' times are UTC instants and reports count by UTC day, month
    # and 15-minute window, so the jobs pin the session clock to UTC.
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base)


def _store(spark: SparkSession, out: str | None, purpose: str) -> Store:
    """The store in folder ``out``, or in a new folder under the checkpoint root."""
    return Store(spark, out or new_run_dir(spark, purpose))


# ------------------------------------------------------------------ reports

def blood_stock(spark: SparkSession, base: str) -> DataFrame:
    return reports.blood_stock(_t(spark, base).blood_inventory)


def stock_levels(spark: SparkSession, base: str) -> DataFrame:
    return reports.stock_levels(reports.blood_stock(_t(spark, base).blood_inventory))


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.dashboard_kpis(t.donor, t.blood_request, t.hospital, t.donation_camp, t.invoice)


def report_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.report_summary(t.donation, t.blood_request, t.donor)


def donations_by_group(spark: SparkSession, base: str) -> DataFrame:
    return reports.donations_by_group(_t(spark, base).donation)


def requests_by_status(spark: SparkSession, base: str) -> DataFrame:
    return reports.requests_by_status(_t(spark, base).blood_request)


def monthly_trend(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.monthly_trend(_t(spark, base).donation, as_of)


def hospital_scorecard(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.hospital_scorecard(t.hospital, t.blood_request)


def hospital_request_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.hospital_request_kpis(_t(spark, base).blood_request)


def billing_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.billing_summary(_t(spark, base).invoice)


def donor_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.donor_totals(t.donor, t.donation, t.appointment)


def ngo_impact(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.ngo_impact(t.ngo, t.donation_camp)


def demand_vs_stock(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return reports.demand_vs_stock(t.blood_request, t.blood_inventory, as_of)


def expiring_stock(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return reports.expiring_stock(_t(spark, base).blood_inventory, as_of, days)


def report_chart_series(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return reports.report_chart_series(t.donation, t.blood_inventory, t.blood_request, as_of)


def turnaround_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.turnaround_quantiles(t.blood_request, t.request_fulfillment)


def approx_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_clients(_t(spark, base).audit_log)


# ------------------------------------------------------------------ listings

def donor_history(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.donor_history(t.donor, t.donation)


def donor_profile(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.donor_profile(t.donor, t.donation, t.appointment)


def camp_listing(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.camp_listing(t.donation_camp, t.ngo, t.hospital)


def ngo_camps(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.ngo_camps(t.ngo, t.donation_camp, t.hospital)


def invoice_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.invoice_ledger(t.invoice, t.request_fulfillment, t.blood_request)


def user_directory(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF_TS) -> DataFrame:
    t = _t(spark, base)
    return listings.user_directory(t.user_account, t.donor, t.hospital, t.ngo, as_of).drop("locked_until")


def account_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF_TS) -> DataFrame:
    t = _t(spark, base)
    return listings.account_summary(listings.user_directory(t.user_account, t.donor, t.hospital, t.ngo, as_of), as_of)


def daily_roster(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, site: str = POLICY.main_site) -> DataFrame:
    t = _t(spark, base)
    return listings.daily_roster(t.appointment, t.donor, as_of, site)


def roster_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, site: str = POLICY.main_site) -> DataFrame:
    t = _t(spark, base)
    return listings.roster_summary(t.appointment, t.donor, as_of, site)


def appointment_worklist(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return listings.appointment_worklist(t.hospital, t.appointment, t.donor, as_of)


def certificate_register(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, prefix: str = "DON",
                         fallback: str = "Blood Donation Centre") -> DataFrame:
    t = _t(spark, base)
    return listings.certificate_register(t.donation, t.donor, as_of, prefix, fallback)


def same_day_collections(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.same_day_collections(t.donation, t.donor)


def request_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.request_details(t.blood_request, t.hospital)


def directory_listing(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.directory_listing(t.hospital, t.ngo, t.donor)


def booking_locations(spark: SparkSession, base: str, site: str = POLICY.main_site) -> DataFrame:
    t = _t(spark, base)
    return listings.booking_locations(t.hospital, t.donation_camp, site)


def notification_outbox(spark: SparkSession, base: str, out: str | None = None, batch: str = "requests") -> DataFrame:
    """Appends the notifications of one batch of requests to ``outbox``, once however often the batch is sent."""
    t = _t(spark, base)
    with _store(spark, out, "notifications").publish(batch) as run:
        return run.append(outbox=listings.notification_outbox(t.blood_request, t.hospital))["outbox"]


def account_visible_records(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return listings.account_visible_records(
        t.user_account, t.hospital, t.donor, t.ngo, t.blood_request, t.invoice, t.appointment, t.donation,
        t.donation_camp,
    )


def lookup_accounts(spark: SparkSession, base: str, keys: list[str] | None = None) -> DataFrame:
    """Resolves ``keys`` at once; by default every account's username in upper case and every stored e-mail."""
    u = _t(spark, base).user_account
    if keys is None:
        wanted = u.select(F.upper("username").alias("lookup_key")).unionByName(u.select(F.col("email").alias("lookup_key")))
    else:
        wanted = spark.createDataFrame([(k,) for k in keys], "lookup_key string")
    return listings.lookup_accounts(u, wanted)


def donor_eligibility(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return listings.donor_eligibility(_t(spark, base).donor, as_of)


def search_donors(spark: SparkSession, base: str, term: str | None = "an", group_id: int | None = None,
                  eligible: bool | None = True) -> DataFrame:
    return listings.search_donors(_t(spark, base).donor, term, group_id, eligible)


# ------------------------------------------------------------------ rankings

def pending_queue(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rankings.pending_queue(t.blood_request, t.hospital)


def request_board(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rankings.request_board(_t(spark, base).blood_request, as_of)


def top_hospitals(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    t = _t(spark, base)
    return rankings.top_hospitals(t.hospital, t.blood_request, k)


def recent_donations(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    t = _t(spark, base)
    return rankings.recent_donations(t.donation, t.donor, k)


def recent_decided_requests(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    t = _t(spark, base)
    return rankings.recent_decided_requests(t.blood_request, t.hospital, k)


def recent_activity(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = _t(spark, base)
    return rankings.recent_activity(t.donation, t.donor, t.blood_request, t.hospital, k)


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rankings.activity_feed(t.donation, t.donor, t.blood_request, t.hospital)


def audit_trail(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    t = _t(spark, base)
    return rankings.audit_trail(t.audit_log, t.user_account, k)


def failed_login_watchlist(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF_TS) -> DataFrame:
    return rankings.failed_login_watchlist(_t(spark, base).user_account, as_of)


def candidate_batch(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return rankings.candidate_batch(t.blood_request, t.blood_inventory, as_of)


def donor_search_page(spark: SparkSession, base: str, term: str | None = "a", group_id: int | None = None,
                      eligible: bool | None = None, page: int = 2, size: int = 20) -> DataFrame:
    return rankings.donor_search_page(_t(spark, base).donor, term, group_id, eligible, page, size)


# ------------------------------------------------------------------ quality

def _validate(spark: SparkSession, out: str | None, name: str, rows: DataFrame, key: str, rules) -> DataFrame:
    """Publish the rows that pass as ``name`` and the others, with the first rule they fail, as ``name``_quarantine."""
    valid, failed = quality.split_valid(rows, rules)
    with _store(spark, out, f"validate-{name}").publish("validation") as run:
        tables = run.replace(**{name: valid, f"{name}_quarantine": failed})
    passed = tables[name].select(key, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    return passed.unionByName(tables[f"{name}_quarantine"].select(key, F.lit(False).alias("valid"), "reason"))


def validate_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "user_account", _t(spark, base).user_account, "user_id", quality.account_rules())


def validate_donors(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "donor", _t(spark, base).donor, "donor_id", quality.donor_rules(as_of))


def validate_hospitals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "hospital", _t(spark, base).hospital, "hospital_id", quality.hospital_rules())


def validate_donations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "donation", _t(spark, base).donations, "donation_id", quality.donation_rules())


def validate_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "blood_request", _t(spark, base).blood_request, "request_id", quality.request_rules())


def validate_appointments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "appointment", _t(spark, base).appointment, "appointment_id", quality.appointment_rules())


def validate_camps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _validate(spark, out, "donation_camp", _t(spark, base).donation_camp, "camp_id", quality.camp_rules())


def _all(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = _t(spark, base)
    return {name: t.get(name) for name in TABLES}


def check_integrity(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_integrity(_all(spark, base))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_keys(_all(spark, base))


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_references(_all(spark, base))


def clean_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``donation_camp`` with clean texts."""
    with _store(spark, out, "clean-text").publish("clean") as run:
        return run.replace(donation_camp=quality.clean_text(_t(spark, base).donation_camp))["donation_camp"]


def normalize_donors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``donor`` with normalised values."""
    donor = _t(spark, base).donor
    with _store(spark, out, "normalize-donors").publish("normalize") as run:
        clean = run.replace(donor=quality.normalized_rows(donor))["donor"]
    return clean.select(*quality.normalize_donors(donor).columns)


def donor_state_drift(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.donor_state_drift(t.donor, t.donation)


def deletable_records(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.deletable_records(t.donor, t.donation, t.appointment, t.hospital, t.blood_request, t.invoice)


def purge_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``donor``, ``hospital`` and ``donation_camp`` without the deleted records, and the ``refused`` ones with their reason."""
    before = _all(spark, base)
    with _store(spark, out, "purge").publish("purge") as run:
        after = run.replace(**maintenance.purge_records(before))
    return maintenance.purge_counts(before, after)


def reject_lapsed_requests(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Publishes ``blood_request`` with lapsed requests rejected, and appends a notice to ``outbox`` for each that has a recipient."""
    t = _t(spark, base)
    with _store(spark, out, "lapsed-requests").publish(f"lapsed-{as_of}") as run:
        lapsed = run.replace(lapsed=maintenance.lapsed_requests(t.blood_request, t.hospital, as_of))["lapsed"]
        run.replace(blood_request=postings.with_status(t.blood_request, lapsed, "Rejected"))
        rejected = postings.with_status(t.blood_request, lapsed, "Rejected").join(lapsed.select("request_id"), "request_id", "left_semi")
        run.append(outbox=listings.notification_outbox(rejected, t.hospital).where("action = 'Rejected'"))
    return lapsed


# ------------------------------------------------------------------ supply

def _admission(run: Run, t: Tables) -> DataFrame:
    """Write what admission decides: admitted donations, refused attempts with their reason, and donors as they are afterwards."""
    decided = run.replace(admission=supply.admit_donations(t.donation, t.donor))["admission"]
    admitted = decided.where("admitted").select("donation_id")
    run.replace(
        donation=t.donations.join(admitted, "donation_id", "left_semi"),
        refused_donation=decided.where("not admitted").drop("admitted"),
        donor=supply.donor_state_after(t.donor, decided),
    )
    return decided


def admit_donations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``donation`` (admitted), ``refused_donation`` and ``donor``."""
    with _store(spark, out, "admit-donations").publish("admission") as run:
        return _admission(run, _t(spark, base)).drop("donation_date")


def record_donations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``donation`` (admitted), ``refused_donation``, ``donor`` and ``blood_inventory`` together."""
    t = _t(spark, base)
    with _store(spark, out, "record-donations").publish("recording") as run:
        decided = _admission(run, t)
        moves = supply.record_donations(t.donation, decided, t.blood_inventory)
        moves = run.append(stock_movement=moves)["stock_movement"]
        run.replace(blood_inventory=postings.moved_stock(t.blood_inventory, moves.withColumn("units", F.col("units_donated"))))
    return moves.select("donation_id", "donor_id", "blood_group_id", "units_donated", "inventory_id", F.col("expiry_date").alias("batch_expiry"))


def post_donations_to_stock(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``blood_inventory`` and appends a ``stock_movement`` for each donation."""
    t = _t(spark, base)
    moves = supply.posted_donations(t.donation, t.blood_inventory)
    with _store(spark, out, "post-donations").publish("posting") as run:
        moves = run.append(stock_movement=moves)["stock_movement"]
        run.replace(blood_inventory=postings.moved_stock(t.blood_inventory, moves.withColumn("units", F.col("units_donated"))))
    return supply.credited_batches(moves, t.blood_inventory)


def allocate_requests(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return supply.allocate_requests(t.blood_request, t.blood_inventory, as_of)


def fulfil_requests(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None, staff_id: int = 1) -> DataFrame:
    """Publishes new ``request_fulfillment`` and ``invoice`` rows with ``blood_request`` and ``blood_inventory`` as they are afterwards."""
    t = _t(spark, base)
    with _store(spark, out, "fulfil-requests").publish(f"fulfil-{as_of}") as run:
        decided = run.replace(allocation=supply.fulfil_requests(t.blood_request, t.blood_inventory, as_of))["allocation"]
        served = decided.where("inventory_id is not null").withColumn("fulfilled_at", F.lit(as_of).cast("timestamp"))
        given = run.append(request_fulfillment=postings.new_fulfilments(served, t.request_fulfillment, staff_id))["request_fulfillment"]
        billed = given.join(served.select("request_id", "hospital_id", "amount"), "request_id").withColumn("issued_date", F.col("fulfilled_at"))
        run.append(invoice=postings.new_invoices(billed, t.invoice))
        moves = served.select("inventory_id", (-F.col("units_provided")).alias("units"))
        run.replace(
            blood_request=postings.with_status(t.blood_request, served, "Approved"),
            blood_inventory=postings.debited_stock(t.blood_inventory, moves),
        )
    return decided


def replay_supply(spark: SparkSession, base: str, out: str | None = None, staff_id: int = 1) -> DataFrame:
    """Publishes a ``request_fulfillment`` for each request served and the final ``blood_inventory``, opened batches included."""
    t = _t(spark, base)
    pending = t.blood_request.where("status = 'Pending'")
    admitted = supply.admitted_donations(t.donation, supply.admit_donations(t.donation, t.donor))
    with _store(spark, out, "replay-supply").publish("replay") as run:
        credits = run.replace(credit=replay.daily_credits(admitted, t.blood_inventory))["credit"]
        served = replay.replay(pending, replay.stock_before(t.blood_inventory, credits), credits)
        served = run.replace(served=served)["served"]
        taken = pending.select("request_id", "blood_group_id", "units_required").join(served, "request_id")
        taken = taken.join(F.broadcast(credits.select("blood_group_id", "opened_on", "expiry_date").where("opened_on is not null").distinct()),
                           ["blood_group_id", "opened_on"], "left")
        given = postings.with_batch_ids(taken, t.blood_inventory).select(
            "request_id", "inventory_id", F.col("units_required").alias("units_provided"), F.col("served_on").cast("timestamp").alias("fulfilled_at"))
        columns = ["blood_group_id", "inventory_id", "opened_on", "expiry_date", "units"]
        moves = credits.select(*columns).unionByName(taken.withColumn("units", -F.col("units_required")).select(*columns))
        run.append(request_fulfillment=postings.new_fulfilments(given, t.request_fulfillment, staff_id))
        run.replace(blood_inventory=postings.moved_stock(t.blood_inventory, moves))
    return pending.select("request_id", "request_date").join(served, "request_id", "left").select(
        "request_id", "served_on", "inventory_id", F.datediff("served_on", "request_date").alias("wait_days"))


def stock_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return supply.stock_ledger(t.blood_inventory, t.request_fulfillment)


def batch_movements(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ledger.batch_movements(t.blood_inventory, t.donation, t.donor, t.request_fulfillment)


def trace_rejected_units(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ledger.trace_rejected_units(t.donation, t.blood_inventory, t.request_fulfillment, t.blood_request)


# ------------------------------------------------------------------ trends

def group_demand_trend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return trends.group_demand_trend(t.blood_request, t.request_fulfillment)


def donor_return_rate(spark: SparkSession, base: str) -> DataFrame:
    return trends.donor_return_rate(_t(spark, base).donation)


def local_donor_appeal(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return trends.local_donor_appeal(t.blood_request, t.hospital, t.donor, as_of)


# ------------------------------------------------------------------ billing

def payment_orders(spark: SparkSession, base: str) -> DataFrame:
    return billing.payment_orders(_t(spark, base).invoice)


def billing_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return billing.billing_reconciliation(t.invoice, t.request_fulfillment, t.blood_request)


def unapplied_payments(spark: SparkSession, base: str, key: str = "demo-callback-key") -> DataFrame:
    """``key`` is the payment service's secret; the default is that of the sample data."""
    t = _t(spark, base)
    return billing.unapplied_payments(t.payment_callback, t.invoice, key)


# ------------------------------------------------------------------ accounts

def unauthorised_admin_actions(spark: SparkSession, base: str) -> DataFrame:
    return accounts.unauthorised_admin_actions(_t(spark, base).audit_log)


def lockout_timeline(spark: SparkSession, base: str, threshold: int = POLICY.lockout_threshold) -> DataFrame:
    return accounts.lockout_timeline(_t(spark, base).audit_log, threshold)


def rate_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    return accounts.rate_limit_breaches(_t(spark, base).audit_log)


def apply_account_transitions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes ``user_account`` as it is afterwards."""
    t = _t(spark, base)
    with _store(spark, out, "account-transitions").publish("transitions") as run:
        changed = run.replace(transition=accounts.apply_account_transitions(t.user_account, t.audit_log))["transition"]
        run.replace(user_account=accounts.with_transitions(t.user_account, changed))
    return changed


# ------------------------------------------------------------------ sources

def load_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed tables without exact repeats, written to ``out`` (a new folder under
    the checkpoint root when not given); returns counts per table."""
    _t(spark, base)
    return load.load_tables(spark, base, out or new_run_dir(spark, "load"))


def export_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every table exported under ``out``, facts by month; returns the manifest."""
    _t(spark, base)
    return load.export_snapshot(spark, base, out or new_run_dir(spark, "snapshot"))


def register_views(spark: SparkSession, base: str) -> DataFrame:
    """Creates the standing SQL views in the session."""
    _t(spark, base)
    return views.register_views(spark, base)


def restore_backup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes every table as CSV below ``out`` and publishes the tables restored from there."""
    _t(spark, base)
    out = out or new_run_dir(spark, "backup")
    with _store(spark, out, "backup").publish("restore") as run:
        return backup.restore_backup(spark, base, f"{run.folder}-csv", run)


# ------------------------------------------------------------------ streams

def stream_admissions(spark: SparkSession, base: str) -> DataFrame:
    """Runs the admission stream over the donation extracts in ``base`` until caught up."""
    _t(spark, base)
    return admissions.stream_admissions(spark, base, base)


def stream_lockouts(spark: SparkSession, base: str) -> DataFrame:
    _t(spark, base)
    return lockouts.stream_lockouts(spark, base)


def stream_audit_activity(spark: SparkSession, base: str) -> DataFrame:
    _t(spark, base)
    return audit_activity.stream_audit_activity(spark, base)


def stream_rate_limits(spark: SparkSession, base: str) -> DataFrame:
    _t(spark, base)
    return windows.stream_rate_limits(spark, base)


def stream_challenges(spark: SparkSession, base: str) -> DataFrame:
    _t(spark, base)
    return windows.stream_challenges(spark, base)


def stream_stock(spark: SparkSession, base: str) -> DataFrame:
    """Runs the stock stream over the donation extracts in ``base``; returns the requests served, with day and batch."""
    _t(spark, base)
    out = stock.stream_stock(spark, base, base)
    return out["allocations"].select("request_id", "served_on", "blood_group_id", "inventory_id", "opened_on", "units_required")


def expired_stock_by_month(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.expired_stock_by_month(_t(spark, base).blood_inventory, as_of)
