"""Analytics on the input feeds and the positions computed from them.

Arguments with the same name share a schema across modules, and ``LandingZone`` provides them all:

- ``capacity`` and ``commitments`` contain readings; ``prices`` contains the full price feed.
- ``nets`` contains ``capacity_kwh``, ``commitment_kwh`` and ``net_kwh`` for each ``plant`` and
  ``trade_date`` present in both energy feeds.
- ``day_prices`` contains one ``price`` per priced ``trade_date``, after all corrections.
- ``portfolios`` maps each ``trader_id`` to every ``plant`` in that trader's portfolio.
"""
