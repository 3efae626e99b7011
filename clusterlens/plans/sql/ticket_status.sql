WITH tk AS (SELECT *, upper(regexp_replace(flags, '\s', '', 'g')) AS f FROM tickets
), ts1 AS (
  SELECT ticket_id, kind, ends_at, renew_until,
    CASE WHEN TIMESTAMPTZ '2026-03-31 00:00:00+00' < starts_at THEN 'not_yet_valid' WHEN TIMESTAMPTZ '2026-03-31 00:00:00+00' >= ends_at THEN 'expired'
         WHEN ((epoch_us(ends_at) - epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00')) / 1e6) <= 3600 THEN 'expiring' ELSE 'valid' END AS status,
    contains(f, 'F') AS forwardable, contains(f, 'R') AS renewable, contains(f, 'I') AS initial, contains(f, 'A') AS preauth
  FROM tk
), ticket_status AS (
  SELECT ticket_id, kind, ends_at, status, forwardable, renewable, initial, preauth,
    coalesce(renewable AND status IN ('valid', 'expiring') AND renew_until > ends_at, false) AS can_renew,
    ((epoch_us(ends_at) - epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00')) / 1e6) AS seconds_left
  FROM ts1
)
SELECT ticket_id, status, forwardable, renewable, initial, preauth, can_renew, seconds_left FROM ticket_status
