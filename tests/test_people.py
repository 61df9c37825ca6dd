"""Customer and staff dimensions over the given customer and staff tables."""

import os

from salesmart import jobs
from salesmart.plans import customers as CU
from salesmart.sources import people
from salesmart.sources.extracts import Extracts

DATA = os.environ["TEST_DATA_DIR"]


def test_contacts_follow_person_then_salesperson(spark):
    source = f"{DATA}/sf0.001"
    aw = people.aw_customer_sources(Extracts(spark, source))
    cust = {r.CustomerID: r for r in aw.customer.collect()}
    stores = {r.BusinessEntityID: r.SalesPersonID for r in aw.store.collect()}
    phones = {}
    for r in aw.person_phone.collect():
        phones.setdefault(r.BusinessEntityID, set()).add(r.PhoneNumber)
    got = CU.customer_contacts(aw).collect()
    found = {}
    for r in got:
        c = cust[int(r.customer_id)]
        want = c.PersonID if c.PersonID is not None else stores.get(c.StoreID)
        assert r.contact_id == want
        found.setdefault(want, set()).add(r.phone)
        if r.phone is None:
            assert r.address is None
    assert found == {contact: phones.get(contact, {None}) for contact in found}
    # One row per customer, phone and address; customers with two of either appear twice.
    assert {int(r.customer_id) for r in got} == set(cust)


def test_dim_customer_keys_are_dense_and_unique(spark):
    dim = jobs.dim_customer_job(spark, f"{DATA}/sf0.001").collect()
    keys = sorted(r.customer_sk for r in dim)
    assert keys == list(range(1, len(dim) + 1))
    assert len({(r.customer_source, r.customer_id) for r in dim}) == len(dim)


def test_customer_rerun_inserts_nothing(spark):
    source = f"{DATA}/sf0.001"
    [row] = jobs.load_dim_customer_rerun_job(spark, source).collect()
    assert row.inserted == 0
    assert row.skipped == row.rows == jobs.dim_customer_job(spark, source).count() > 0


def test_dim_employee_refuses_missing_dates(spark):
    dim = jobs.dim_employee_job(spark, f"{DATA}/sf0.001").collect()
    assert all(r.employee_hiredate is not None and r.employee_birthdate is not None for r in dim)
    assert all(r.employee_title != "" for r in dim)
    assert sorted(r.employee_sk for r in dim) == list(range(1, len(dim) + 1))


def test_staff_are_either_keyed_or_refused(spark):
    from salesmart.plans import employees as EM

    source = f"{DATA}/sf0.001"
    staff = EM.conformed_employees(people.staff_sources(Extracts(spark, source))).collect()
    refused = {(r.source, r.employeeid): r.reason for r in jobs.refused_employees_job(spark, source).collect()}
    keyed = {(r.employee_source, r.employee_employeeid) for r in jobs.dim_employee_job(spark, source).collect()}
    assert refused and keyed and not (set(refused) & keyed)
    for r in staff:
        key = (r.employee_source, r.employee_employeeid)
        if r.employee_hiredate is None:
            assert refused[key] == "missing_hire_date"
        elif r.employee_birthdate is None:
            assert refused[key] == "missing_birth_date"
        else:
            assert key in keyed


def test_staff_dates_extend_the_date_table(spark):
    source = f"{DATA}/sf0.001"
    with_staff = {r.DATE_date for r in jobs.dim_date_with_staff_job(spark, source).collect()}
    staff = jobs.dim_employee_job(spark, source).collect()
    assert {r.employee_hiredate for r in staff} <= with_staff
    assert {r.employee_birthdate for r in staff} <= with_staff


def test_every_customer_on_file_is_loaded_with_its_attributes(spark):
    source = f"{DATA}/sf0.001"
    dim = {(r.customer_source, r.customer_id): r for r in jobs.dim_customer_job(spark, source).collect()}
    flat = spark.read.parquet(f"{source}/flat_customer.parquet").filter("CustomerID IS NOT NULL").collect()
    aw = spark.read.parquet(f"{source}/aw_customer.parquet").filter("CustomerID IS NOT NULL").collect()
    assert set(dim) == {(r.Source, r.CustomerID) for r in flat} | {("AW", str(r.CustomerID)) for r in aw}
    for r in flat:
        d = dim[r.Source, r.CustomerID]
        assert (d.customer_company_name, d.customer_address, d.customer_phone) == (r.CompanyName, r.Address, r.Phone)
