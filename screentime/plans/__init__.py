"""Jobs over a folder of input tables (``jobs``) and the saved tables they
maintain (``store``): current, per-interval, history, daily episode table,
clean frames and quarantine."""
