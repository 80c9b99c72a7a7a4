"""Streaming jobs for the incoming feed, deletion requests and campaign changes.

Records may arrive out of order and late data is never dropped, so no job uses a watermark. A job can be stopped
and restarted at any point without losing or duplicating input. Each is a ``StreamJob`` that can run on live
streams, with a corresponding named job that replays a snapshot through it.
"""
