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
), live AS (
  SELECT tickets.kind, t.can_renew, floor(((epoch_us(tickets.ends_at) - epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00')) / 1e6) / 3600)::INT AS n
  FROM ticket_status t JOIN tickets ON tickets.ticket_id = t.ticket_id WHERE tickets.starts_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 00:00:00+00' < tickets.ends_at
), grid AS (SELECT DISTINCT kind, unnest(range(0, 24)) AS n FROM tickets)
SELECT g.kind, make_timestamp(epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') + g.n * 3600000000) AS hour,
  count(l.n) AS expiring, count(l.n) FILTER (WHERE l.can_renew) AS renewable
FROM grid g LEFT JOIN live l ON l.kind = g.kind AND l.n = g.n GROUP BY g.kind, g.n
