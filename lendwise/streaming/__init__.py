"""Structured Streaming jobs over arriving loans and application forms.

* ``portfolio_streams``   - running rule-band counts, HIGH-risk alerts and
  incremental scoring of new loans with the saved model.
* ``application_streams`` - streaming scorecard, de-duplication of
  resubmitted forms and daily counts in event-time windows.

Every job keeps its progress in a checkpoint folder and writes its output
exactly once: file sinks commit through the sink's own log, and
``foreachBatch`` writers replace the partition of their batch id, so a
batch replayed after a failure rewrites the same rows instead of adding
them again.
"""
