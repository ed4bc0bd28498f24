"""Structured Streaming jobs over unit extract files landing in a folder.

* :mod:`roadlens.streaming.landing` appends landed unit files to a stored
  units table exactly once (file source + file sink, both tracked in the
  query's checkpoint);
* :mod:`roadlens.streaming.running` keeps running answers (motorcycle
  count, per-make casualty totals, male fatal crashes, licensed
  hit-and-run pairs) in streaming state and publishes the complete result
  after every micro-batch.

All jobs resume from their checkpoint folder after a stop: files already
processed are not read again and state is restored.
"""
