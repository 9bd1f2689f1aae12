"""linenkit: Spark jobs over the order, review and admin data of a bedding-rental site.

The package turns the site's request log and stored tables into DataFrames:
it cleans untrusted JSON submissions, replays keyed table changes, computes
rating summaries and privacy-safe review feeds, labels requests with the
site's rate-limit decisions and audits admin access. Every operator is a
DataFrame-in, DataFrame-out function that composes with ``df.transform``.
"""

from linenkit.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
