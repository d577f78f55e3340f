"""shelfwise: store range planning on Spark.

From till lines, catalogue, stock, receipts, prices and shopper similarity, shelfwise reconstructs what every
store offered week by week, estimates own- and cross-price elasticities, finds products that look-alike shoppers
buy elsewhere, and picks each store's product range with expected units, revenue and margin - for all stores and
divisions at once, as one Spark plan keyed by the job ``(store_a, soar_no, div_group, season)``.
"""

__all__ = ["config"]
