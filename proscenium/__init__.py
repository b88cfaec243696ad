"""Theatre network analytics on Spark.

Reports, accounting, a budget ledger, booking and ticketing rules, integrity
checks and streaming jobs for a network of theatres and touring companies,
each a DataFrame transformation. ``proscenium.jobs`` runs any of them on a
folder of the eleven tables.
"""
