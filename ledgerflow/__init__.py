"""ledgerflow: order analytics on Spark.

Turns raw customer, order, order-change and exchange-rate tables into a clean customer
dimension and order fact table, profiles the raw inputs for data-quality problems and
reports customer lifetime value. Every step is a Spark DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:
    functions/  Column -> Column building blocks (text cleaning, the date rule, money).
    sources/    Declared schemas, source extraction, sinks and a merge-on-read keyed table.
    operators/  DataFrame -> DataFrame operators (deduplication, rate lookup, ranking, ...).
    plans/      Reports and jobs built from the operators, each runnable from a folder.
    streaming/  Structured Streaming versions of the loads and monitors.
"""

__version__ = "0.1.0"
