"""Customer dimension: conform three companies' customers into one table.

AW keeps customers normalised: a customer is a person or a store; a store's
contact is its salesperson. Phone numbers hang off the contact, and the
address is found through the contact's entity-address bridge. NW and AC keep
one flat customer table each. Every source is mapped to the same columns
before the union (so same-named columns such as ``City`` and ``city`` never
meet), and ids become text, since NW ids are letters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.products import load_keyed_dimension
from salesmart.sources.store import TableStore


CUSTOMER_COLUMNS = ["customer_id", "customer_company_name", "customer_address", "customer_city",
                    "customer_zip", "customer_phone", "customer_source"]


@dataclass
class AwCustomerSources:
    """AW tables behind a customer (columns as in the AW system)."""

    customer: DataFrame          # CustomerID, StoreID, PersonID
    store: DataFrame             # BusinessEntityID (the store id), Name, SalesPersonID
    person_phone: DataFrame      # BusinessEntityID, PhoneNumber
    entity_address: DataFrame    # BusinessEntityID, AddressID
    address: DataFrame           # AddressID, AddressLine1, City, PostalCode, StateProvinceID


def customer_contacts(aw: AwCustomerSources, address_via: str = "phone") -> DataFrame:
    """AW customers with their contact, phone and address.

    The contact is the customer's person, or for a store customer with no
    person the store's salesperson. By default the address is looked up
    through the phone record (a contact without a phone gets no address),
    as the original load did; ``address_via='contact'`` looks it up from
    the contact directly.
    """
    stores = aw.store.select(F.col("BusinessEntityID").alias("StoreID"), F.col("Name").alias("company_name"),
                             F.col("SalesPersonID").alias("store_contact"))
    with_contact = (aw.customer.select("CustomerID", "StoreID", "PersonID")
                    .join(stores, "StoreID", "left")
                    .withColumn("contact_id", F.coalesce(F.col("PersonID"), F.col("store_contact"))))
    phones = aw.person_phone.select(F.col("BusinessEntityID").alias("phone_entity"), "PhoneNumber")
    with_phone = with_contact.join(phones, F.col("contact_id") == F.col("phone_entity"), "left")
    via = F.col("phone_entity") if address_via == "phone" else F.col("contact_id")
    bridge = aw.entity_address.select(F.col("BusinessEntityID").alias("address_entity"), "AddressID")
    with_address = (with_phone.join(bridge, via == F.col("address_entity"), "left")
                    .join(aw.address.select("AddressID", "AddressLine1", "City", "PostalCode"), "AddressID", "left"))
    return with_address.select(
        F.col("CustomerID").cast("string").alias("customer_id"), F.col("contact_id").cast("bigint"),
        "company_name", F.col("PhoneNumber").alias("phone"), F.col("AddressLine1").alias("address"),
        F.col("City").alias("city"), F.col("PostalCode").alias("zip"))


def conformed_customers(aw_contacts: DataFrame, nw_customers: DataFrame, ac_customers: DataFrame) -> DataFrame:
    """NW, AC and AW customers with warehouse columns, one select per source."""
    nw = nw_customers.select(
        F.col("CustomerID").cast("string").alias("customer_id"),
        F.col("CompanyName").alias("customer_company_name"), F.col("Address").alias("customer_address"),
        F.col("City").alias("customer_city"), F.col("PostalCode").alias("customer_zip"),
        F.col("Phone").alias("customer_phone"), F.lit("NW").alias("customer_source"))
    ac = ac_customers.select(
        F.col("id").cast("string").alias("customer_id"),
        F.col("company_name").alias("customer_company_name"), F.col("address").alias("customer_address"),
        F.col("city").alias("customer_city"), F.col("zip").alias("customer_zip"),
        F.col("phone").alias("customer_phone"), F.lit("AC").alias("customer_source"))
    aw = aw_contacts.select(
        "customer_id", F.col("company_name").alias("customer_company_name"),
        F.col("address").alias("customer_address"), F.col("city").alias("customer_city"),
        F.col("zip").alias("customer_zip"), F.col("phone").alias("customer_phone"),
        F.lit("AW").alias("customer_source"))
    return nw.unionByName(ac).unionByName(aw).select(*[F.col(c).cast("string") for c in CUSTOMER_COLUMNS])


def one_customer_per_key(customers: DataFrame) -> DataFrame:
    """One row per (source, customer id): the lowest attribute tuple wins.

    A customer reached through two addresses appears twice in the AW join;
    the dimension keeps one of them, chosen deterministically.
    """
    keys = ["customer_source", "customer_id"]
    attrs = [c for c in CUSTOMER_COLUMNS if c not in keys]
    return (customers.filter(F.col("customer_id").isNotNull())
            .groupBy(*keys).agg(F.min(F.struct(*attrs)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in attrs]))


def refused_customers(customers: DataFrame) -> DataFrame:
    """Customers without an id, with the reason; all others are accepted."""
    return (customers.filter(F.col("customer_id").isNull())
            .select(F.col("customer_source").alias("source"), F.col("customer_company_name").alias("company_name"),
                    F.lit("missing_customer_id").alias("reason")))


def load_dim_customer(store: TableStore, customers: DataFrame) -> tuple[int, int]:
    """Load the customer dimension with one ``customer_sk`` per (source, customer id).

    Customers that can't be keyed go to ``customer_rejects``.
    """
    store.insert_absent(refused_customers(customers), "customer_rejects", ["source", "company_name", "reason"])
    return load_keyed_dimension(store, "customer", one_customer_per_key(customers),
                                ["customer_source", "customer_id"], "customer_sk",
                                ["customer_sk", *CUSTOMER_COLUMNS])
