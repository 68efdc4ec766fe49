"""Operators for ownership trees, service claims, credit master and user access, on small
rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import access, aftersales, core, hierarchy, masterdata


def test_role_closure_follows_nesting_and_stops_on_cycles(spark):
    edges = spark.createDataFrame([("R1", "R2"), ("R2", "R3"), ("R3", "R1"), ("R2", "P1")], "parent string, child string")
    got = {(r.ancestor, r.member): r.depth for r in access.role_closure(edges).collect()}
    assert got[("R1", "P1")] == 2 and got[("R1", "R1")] == 0 and got[("R3", "P1")] == 3
    assert len(got) == 4 * 4 - 3  # every role reaches every node; P1 reaches only itself


def test_effective_access_needs_all_fields_in_one_authorisation(spark):
    user_roles = spark.createDataFrame([("U1", "COMP", None, None), ("U2", "R_A", None, dt.date(2020, 1, 1))],
                                       "user_id string, role string, valid_from date, valid_to date")
    edges = spark.createDataFrame([("COMP", "R_A"), ("COMP", "R_B")], "parent string, child string")
    values = spark.createDataFrame([
        ("R_A", "A1", "F_BKPF_BUK", "BUKRS", "1000", ""), ("R_A", "A1", "F_BKPF_BUK", "ACTVT", "0*", ""),
        ("R_B", "B1", "F_BKPF_BUK", "BUKRS", "2000", "2999"), ("R_B", "B2", "F_BKPF_BUK", "ACTVT", "01", ""),
        ("R_A", "A2", "S_TCODE", "TCD", "FB*", "")],
        "role string, auth_id string, object string, field string, low string, high string")
    req = spark.createDataFrame([("FB01", "S_TCODE", "TCD", "FB01"), ("FB01", "F_BKPF_BUK", "BUKRS", "$BUKRS"),
                                 ("FB01", "F_BKPF_BUK", "ACTVT", "01"), ("FK01", "S_TCODE", "TCD", "FK01")],
                                "tcode string, object string, field string, value string")
    grants = access.expand_grants(user_roles, edges, values, dt.date(2024, 6, 30))
    got = {(r.user_id, r.tcode) for r in access.effective_access(grants, req).collect()}
    assert got == {("U1", "FB01")}


def test_every_checked_value_is_needed_and_companies_come_from_the_same_authorisation(spark):
    grants = spark.createDataFrame(
        [("ANNA", "R1", "R1", "A1", "PAY", "ACTVT", "02", None), ("ANNA", "R1", "R1", "A1", "PAY", "ACTVT", "20", "29"),
         ("ANNA", "R1", "R1", "A1", "PAY", "BUKRS", "1000", None), ("ANNA", "R1", "R1", "A2", "PAY", "BUKRS", "2000", None),
         ("BERT", "R2", "R2", "A3", "PAY", "ACTVT", "02", None), ("BERT", "R2", "R2", "A3", "PAY", "BUKRS", "*", None)],
        "user_id string, granting_role string, role string, auth_id string, object string, field string, low string, high string")
    checks = spark.createDataFrame([("F110", "PAY", "ACTVT", "02"), ("F110", "PAY", "ACTVT", "21")],
                                   "tcode string, object string, field string, value string")
    assert [(r.user_id, r.tcode) for r in access.effective_access(grants, checks).collect()] == [("ANNA", "F110")]
    named = spark.createDataFrame([("F110", "PAY")], "tcode string, object string")
    scopes = access.company_scopes(grants, checks, named, ["1000", "2000"])
    assert [tuple(r) for r in scopes.collect()] == [("ANNA", "F110", ["1000"])]


def test_a_company_counts_if_all_objects_are_open_there(spark):
    """PAY and BANK both name a company; a placeholder opens none, and MENU names none."""
    def auth(user, auth_id, obj, low, high=None):
        return [(user, "R", "R", auth_id, obj, "ACTVT", "01", None), (user, "R", "R", auth_id, obj, "BUKRS", low, high)]

    rows = (auth("ANNA", "A1", "PAY", "1000", "1999") + auth("ANNA", "A2", "BANK", "1200") + auth("ANNA", "A3", "BANK", "2000")
            + auth("BERT", "B1", "PAY", "*") + auth("BERT", "B2", "BANK", "$BUKRS")
            + [(u, "R", "R", f"M{u}", "MENU", "ACTVT", "01", None) for u in ("ANNA", "BERT")])
    grants = spark.createDataFrame(rows, "user_id string, granting_role string, role string, auth_id string, object string, "
                                         "field string, low string, high string")
    checks = spark.createDataFrame([("F110", "PAY", "ACTVT", "01"), ("F110", "BANK", "ACTVT", "01"), ("OB52", "MENU", "ACTVT", "01")],
                                   "tcode string, object string, field string, value string")
    named = spark.createDataFrame([("F110", "PAY"), ("F110", "BANK")], "tcode string, object string")
    codes = ["1000", "1200", "2000"]
    scopes = access.company_scopes(grants, checks, named, codes)
    assert {tuple(r)[:2]: r.companies for r in scopes.collect()} == {("ANNA", "F110"): ["1200"], ("BERT", "F110"): []}
    rules = spark.createDataFrame([("S1", "High", "F110"), ("S1", "High", "OB52")], "rule_id string, risk string, tcode string")
    conflicts = access.access_conflicts(access.effective_access(grants, checks), rules)
    assert conflicts.count() == 2
    found = access.scoped_access_conflicts(conflicts, scopes, codes).collect()
    assert [(r.user_id, r.risk, r.companies) for r in found] == [("ANNA", "High", ["1200"])]


def test_every_company_through_several_grants(spark):
    rows = [("ANNA", "R1", "R1", "A1", "PAY", "BUKRS", "1000", "1999"), ("ANNA", "R2", "R2", "A2", "PAY", "BUKRS", "2*", None),
            ("BERT", "R1", "R1", "A1", "PAY", "BUKRS", "1000", "1999"), ("BERT", "R3", "R3", "A3", "S_TABU_DIS", "ACTVT", "01", "03"),
            ("DDIC", "R4", "R4", "A4", "S_TCODE", "TCD", "*", None)]
    grants = spark.createDataFrame(rows, "user_id string, granting_role string, role string, auth_id string, object string, "
                                         "field string, low string, high string")
    found = {(r.user_id, r.control, r.object): r.roles for r in access.user_controls(grants, ["1000", "1200", "2000"]).collect()}
    assert found == {("ANNA", "every company", "PAY"): ["R1", "R2"], ("BERT", "direct table edits", "S_TABU_DIS"): ["R3"],
                     ("DDIC", "every transaction", "S_TCODE"): ["R4"], ("DDIC", "default user", None): ["R4"]}


def test_entries_after_leaving_and_after_the_last_valid_day(spark):
    def on(m, d):
        return dt.date(2024, m, d)

    users = spark.createDataFrame(
        [("ANNA", "A", "STAFF", None, [(on(1, 1), "01", "Clerk"), (on(5, 1), "10", None), (on(8, 1), "01", "Clerk")]),
         ("BERT", "A", "STAFF", on(6, 30), []), ("CARL", "A", "DISABLED", None, None),
         ("DORA", "A", None, None, [(on(1, 1), "01", "Clerk"), (on(3, 1), "02", "Buyer")])],
        "user_id string, user_type string, user_group string, valid_to date, moves array<struct<begins:date,action:string,job:string>>")
    entries = [("anna ", on(4, 30)), ("ANNA", on(5, 1)), ("ANNA", on(7, 31)), ("ANNA", on(8, 1)), ("BERT", on(6, 30)),
               ("CARL", on(2, 2)), ("DORA", on(12, 1))]
    headers = spark.createDataFrame([("1000", 2024, str(k), u, d) for k, (u, d) in enumerate(entries)],
                                    "company string, fiscal_year int, doc_id string, user_id string, entry_date date")
    openers = spark.createDataFrame([("DORA",)], "user_id string")
    found = {r.user_id: r for r in access.leaver_mover_access(users, headers, openers, on(12, 31), ["DISABLED"]).collect()}
    assert (found["ANNA"].entries, found["ANNA"].entries_after_leaving, found["ANNA"].left_on) == (4, 2, None)
    assert found["BERT"].entries_after_expiry == 0 and found["DORA"].job_changed_on == on(3, 1)
    assert {k for k, r in found.items() if r.needs_review} == {"ANNA", "CARL", "DORA"}


def test_conflicts_and_company_scope(spark):
    acc = spark.createDataFrame([("U1", "FK01", ["R1"]), ("U1", "F110", ["R2"]), ("U2", "FK01", ["R1"])],
                                "user_id string, tcode string, granting_roles array<string>")
    rules = spark.createDataFrame([("SOD1", "High", "FK01"), ("SOD1", "High", "F110")], "rule_id string, risk string, tcode string")
    conflicts = access.access_conflicts(acc, rules)
    assert [(r.user_id, r.tcodes, r.granting_roles) for r in conflicts.collect()] == [
        ("U1", ["F110", "FK01"], ["R1", "R2"])]
    disjoint = spark.createDataFrame([("U1", "FK01", ["1000"]), ("U1", "F110", ["1500", "2000"])],
                                     "user_id string, tcode string, companies array<string>")
    overlap = spark.createDataFrame([("U1", "FK01", ["1000", "1500"]), ("U1", "F110", ["1500"])],
                                    "user_id string, tcode string, companies array<string>")
    codes = ["1000", "1500", "2000"]
    assert access.scoped_access_conflicts(conflicts, disjoint, codes).count() == 0
    assert access.scoped_access_conflicts(conflicts, overlap, codes).count() == 1


def test_flatten_hierarchy_paths_and_bridge(spark):
    edges = spark.createDataFrame([("H", "A"), ("H", "B"), ("A", "A1"), ("A1", "H")], "parent string, child string")
    paths, bridge = hierarchy.flatten_hierarchy(edges, root="H")
    assert sorted(r.path_id for r in paths.collect()) == ["H>A>A1", "H>B"]
    assert {(r.level, r.member) for r in bridge.filter("path_id = 'H>A>A1'").collect()} == {(0, "H"), (1, "A"), (2, "A1")}


def test_nodes_that_hold_each_other_share_a_level(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "B"), ("C", "D"), ("X", "Y"), ("Y", "X")],
                                  "parent string, child string")
    nodes = spark.createDataFrame([(c,) for c in "ABCDXYZ"], "node string")
    found = hierarchy.hierarchy_members(nodes, edges, access.role_closure(edges)).collect()
    assert sorted((r.path_id, r.level, r.node) for r in found) == [
        ("A>B>D", 0, "A"), ("A>B>D", 1, "B"), ("A>B>D", 1, "C"), ("A>B>D", 2, "D"), ("X", 0, "X"), ("X", 0, "Y"), ("Z", 0, "Z")]


def test_running_totals_go_on_across_partitions(spark):
    """One group fills nearly all partitions."""
    rows = [("hot" if k % 10 else "cold", k, k % 7 - 3 if k % 13 else None) for k in range(2000)]
    df = spark.createDataFrame(rows, "name string, at int, amount int").repartition(6)
    found = core.running_totals(df, ["name"], [F.col("at")], {"amount": "total"}).collect()
    expected, sums = {}, {"hot": 0, "cold": 0}
    for name, at, amount in rows:
        sums[name] += amount or 0
        expected[at] = sums[name]
    assert {r["at"]: r.total for r in found} == expected


def test_repeat_repairs_limit_is_inclusive(spark):
    claims = spark.createDataFrame([("J1", "S1", dt.date(2024, 1, 1)), ("J2", "S1", dt.date(2024, 3, 31)),
                                    ("J3", "S1", dt.date(2024, 7, 1))], "job_id string, serial string, repair_date date")
    got = {r.job_id: (r.gap_days, r.repeat, r.before_repeat) for r in aftersales.repeat_repairs(claims).collect()}
    assert got == {"J1": (None, False, True), "J2": (90, True, False), "J3": (92, False, False)}


def test_credit_limit_takes_the_greater_of_own_and_account(spark):
    credit = spark.createDataFrame([("C1", "A1", None, "C2"), ("C2", "A1", 5000.0, None), ("C3", "A1", 100.0, None)],
                                   "customer string, credit_area string, individual_limit double, credit_account string")
    areas = spark.createDataFrame([("A1", 1000.0)], "credit_area string, default_limit double")
    got = {r.customer: r.effective_limit for r in masterdata.credit_limits(credit, areas).collect()}
    assert got == {"C1": 5000.0, "C2": 5000.0, "C3": 100.0}


def test_turnaround_bands_and_suspicious_claims(spark):
    from ledgerlens.operators.aftersales import part_usage, repair_turnaround, suspicious_claims

    north = spark.createDataFrame([("N", "J1", dt.date(2024, 1, 1), dt.date(2024, 1, 11))],
                                  "region string, job_id string, received date, repaired date")
    south = spark.createDataFrame([("S", "J2", dt.date(2024, 1, 20), dt.date(2024, 1, 1), "x")],
                                  "region string, job_id string, repaired date, received date, extra string")
    t = {r.job_id: (r.days, r.band) for r in repair_turnaround([north, south], [("repair", "received", "repaired")]).collect()}
    assert t == {"J1": (10, "2-10"), "J2": (19, "11-20")}
    claims = spark.createDataFrame([
        ("J1", "AB12345", "DE", True, True, 10.0, 5.0, 20.0),
        ("J2", "AB12345", "FR", False, True, 10.0, 15.0, 20.0),
        ("J3", "0000000", "DE", True, False, 1.0, 1.0, 2.0)],
        "job_id string, serial string, country string, in_warranty boolean, maker_pays boolean, "
        "labour_cost double, parts_cost double, total_cost double")
    got = {r.job_id: (r.out_of_warranty_paid, r.junk_serial, r.several_countries, r.shares_above_total)
           for r in suspicious_claims(claims).collect()}
    assert got == {"J1": (False, False, True, False), "J2": (True, False, True, True), "J3": (False, True, False, False)}
    parts = spark.createDataFrame([("J1", "U1", "P100-A", 5.0), ("J2", "U1", "P100-B", 7.0), ("J3", "U2", "P100", 1.0)],
                                  "job_id string, serial string, part_code string, cost double")
    u = {r.part_code: (r.jobs, r.base_jobs, r.most_jobs_one_unit) for r in part_usage(parts).collect()}
    assert u == {"P100-A": (1, 3, 2), "P100-B": (1, 3, 2), "P100": (1, 3, 2)}


def test_channel_stock_and_tax_rates(spark):
    from ledgerlens.operators.channel import channel_stock, effective_tax_rates

    weekly = spark.createDataFrame([("D1", "M1", 1, 10, 4, 16), ("D1", "M1", 2, 0, 3, 12)],
                                   "dealer string, model string, week int, sell_in int, sell_out int, reported_stock int")
    opening = spark.createDataFrame([("D1", "M1", 10)], "dealer string, model string, opening_stock int")
    got = [(r.week, r.computed_stock, r.difference) for r in channel_stock(weekly, opening).orderBy("week").collect()]
    assert got == [(1, 16, 0), (2, 13, 1)]
    filings = spark.createDataFrame([("E1", "tax", "thousands", 250.0, 0.0), ("E1", "income", "millions", 1.0, 0.0)],
                                    "entity string, metric string, unit string, y2023 double, y2024 double")
    rates = {r.year: (r.rate, r.band) for r in effective_tax_rates(filings, {"y2023": 2023, "y2024": 2024}).collect()}
    assert rates == {2023: (25.0, "20-30"), 2024: (None, None)}


def test_controls_one_scan_per_table_and_transports(spark):
    from ledgerlens.operators.controls import ControlRule, control_coverage, evaluate_controls, transport_audit

    # Made-up settings rows for the test.
    locations = spark.createDataFrame([("1000", "L1", "X"), ("1000", "L2", "")], "plant string, loc string, neg_stock string")
    clients = spark.createDataFrame([("100", "P", "1"), ("200", "T", "0")], "client string, role string, locked string")
    rules = [ControlRule("NEG_STOCK", "locations", ["plant", "loc"], "neg_stock = 'X'", ["neg_stock"]),
             ControlRule("CLIENT_PROD", "clients", ["client"], "role <> 'P'", ["role"]),
             ControlRule("CLIENT_LOCK", "clients", ["client"], "role = 'P' AND locked <> '1'")]
    got = {(r.control_id, r.object_key): r.failed
           for r in evaluate_controls({"locations": locations, "clients": clients}, rules, "ERP1").collect()}
    assert got == {("NEG_STOCK", "1000|L1"): True, ("NEG_STOCK", "1000|L2"): False, ("CLIENT_PROD", "100"): False,
                   ("CLIENT_PROD", "200"): True, ("CLIENT_LOCK", "100"): False, ("CLIENT_LOCK", "200"): False}
    req = spark.createDataFrame([("K1", "W", "ANNA", "DEV"), ("K2", "W", "BEN", "PRD")],
                                "request_id string, request_type string, owner string, origin_system string")
    imp = spark.createDataFrame([("K1", "PRD", "anna", None, 0), ("K2", "PRD", "OPS", None, 8)],
                                "request_id string, target_system string, imported_by string, imported_at timestamp, return_code int")
    t = {r.request_id: (r.import_status, r.foreign_origin, r.self_imported)
         for r in transport_audit(req, imp, ["DEV"]).collect()}
    assert t == {"K1": ("ok", False, True), "K2": ("error", True, False)}
    eu = spark.createDataFrame([("C1", "X", "")], "control_id string, erp string, crm string")
    us = spark.createDataFrame([("C2", "X")], "control_id string, crm string")
    progress = spark.createDataFrame([("E1", 1, "C1", True, True), ("E1", 1, "C2", True, False)],
                                     "entity string, week int, control_id string, planned boolean, tested boolean")
    matrix, weekly = control_coverage([eu, us], ["erp", "crm"], progress)
    assert sorted(tuple(r) for r in matrix.collect()) == [("C1", "erp"), ("C2", "crm")]
    assert [tuple(r) for r in weekly.collect()] == [("E1", 1, 2, 1)]


def test_partner_sales_flags_and_monthly_units(spark):
    from decimal import Decimal

    from ledgerlens.operators.channel import partner_sales

    rates = spark.createDataFrame([("M", "USD", "EUR", "79759898", Decimal("-1.10000"), None, None)],
                                  "rate_type string, from_currency string, to_currency string, valid_from_inv string, "
                                  "rate decimal(12,5), from_factor int, to_factor int")
    currencies = spark.createDataFrame([], "currency string, decimals int")
    a = spark.createDataFrame([("V1", "P1", dt.date(2024, 2, 1), 2, Decimal("10.00"), Decimal("20.00"), "USD")] * 2,
                              "vendor string, product string, report_date date, units int, unit_price decimal(19,4), "
                              "amount decimal(19,4), currency string")
    b = spark.createDataFrame([("V1", "P1", dt.date(2024, 2, 9), 1, Decimal("12.00"), Decimal("12.00"), "USD")],
                              "vendor string, product string, report_date date, units int, unit_price decimal(19,4), "
                              "amount decimal(19,4), currency string")
    lines, monthly = partner_sales([a, b], rates, currencies)
    assert lines.filter("repeated").count() == 2 and lines.filter("several_prices").count() == 3
    m = monthly.first()
    assert (m.units, float(m.amount_eur)) == (5, round(52 / 1.1, 4))
