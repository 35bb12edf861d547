"""Customers that share e-mail addresses or logins, grouped into businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.functions.expressions import norm_key
from ordenia.operators.components import components
from ordenia.sources.tables import read_table
from ordenia.storage import cut_lineage


def customer_contacts(clientes: DataFrame, usuarios: DataFrame) -> DataFrame:
    """id_cliente and contacto: each e-mail address of a customer, and each login of its users."""
    address = F.explode(F.split(F.lower("email"), ",")).alias("valor")
    emails = clientes.select("id_cliente", address).select("id_cliente", F.lit("email").alias("tipo"), F.trim("valor").alias("valor"))
    logins = usuarios.join(clientes.select("id_cliente"), "id_cliente", "left_semi").select(
        "id_cliente", F.lit("usuario").alias("tipo"), norm_key("usuario").alias("valor")
    )
    return emails.unionByName(logins).where("valor <> ''").select("id_cliente", F.struct("tipo", "valor").alias("contacto")).distinct()


def group_customers(clientes: DataFrame, usuarios: DataFrame) -> DataFrame:
    """Each customer's group, the least id among customers connected by contacts, and the group's size and companies.

    All customers of a contact are linked to the first of them, so a contact
    that very many share gives one link each, not one for every two.
    """
    contacts = cut_lineage(customer_contacts(clientes, usuarios))
    first = contacts.groupBy("contacto").agg(F.min("id_cliente").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = components(contacts.join(first, "contacto").select(F.col("id_cliente").alias("a"), "b"))
    member = clientes.select("id_cliente", "id_empresa").join(found, F.col("id_cliente") == F.col("nodo"), "left")
    member = cut_lineage(member.select("id_cliente", "id_empresa", F.coalesce("componente", "id_cliente").alias("grupo")))
    per_company = member.groupBy("grupo", "id_empresa").agg(F.count("*").alias("n"))
    sizes = per_company.groupBy("grupo").agg(F.sum("n").alias("n_clientes"), F.count("id_empresa").alias("n_empresas"))
    return member.join(sizes, "grupo").select("id_cliente", "grupo", "n_clientes", "n_empresas")


def customer_contact_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers of all companies grouped by shared e-mail addresses and logins, to see which accounts are one business."""
    return group_customers(read_table(spark, sf_dir, "clientes"), read_table(spark, sf_dir, "usuarios"))
