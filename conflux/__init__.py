"""conflux: consolidate payment processor exports into one transaction fact with Spark.

Processor exports (Stripe, Adyen, Rapyd, Checkout.com, or any processor declared as a
:class:`conflux.providers.ProviderSpec`) are loaded and validated, conformed to one
transaction schema, resolved against the processor and merchant registries, published as
a fact and two dimension tables, audited against the declared data contract and reported
per processor. Everything runs as Spark DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
