"""tillsight: point-of-sale analytics on Spark.

Cleans and checks till exports (orders, order lines, menu, payments, guests,
staff, stock usage, a restaurant directory), builds the order-line detail fact,
computes revenue / order / product KPIs and SQL views, publishes report and
warehouse tables, and backtests and forecasts daily revenue for many series at
once.  Every function returns a lazy DataFrame; nothing is collected to the
driver except small, bounded results the caller asks for.
"""

__version__ = "0.1.0"
