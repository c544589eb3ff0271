"""DuckDB reference queries for the final results of :mod:`starcast.streaming.unanswered`."""

from starcast.plans.shared_sql import FEED_CTE

_IS_LATE = "epoch_us(received_at) > (feed.ts::HUGEINT + 604800) * 1000000"

UNANSWERED_REQUESTS = f"""
WITH {FEED_CTE}
SELECT DISTINCT request_id, user_id, item_id, ts FROM score_requests asked
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  AND (SELECT max(epoch_us(received_at)) FROM feed) > (ts::HUGEINT + 1209600) * 1000000
  AND NOT EXISTS (
    SELECT 1 FROM feed
    WHERE feed.user_id = asked.user_id AND feed.item_id = asked.item_id
      AND feed.ts::HUGEINT - asked.ts BETWEEN 0 AND 604800 AND NOT {_IS_LATE})"""

LATE_EVENT_COUNT = (
    f"WITH {FEED_CTE} SELECT count(*) AS n_late FROM feed WHERE {_IS_LATE}"
)
