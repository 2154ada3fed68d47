WITH RECURSIVE links AS (FROM ${large_links}), reaches(origin, target) AS (
  SELECT sender, receiver FROM links
  UNION
  SELECT origin, receiver FROM reaches JOIN links ON target = sender
), members AS (
  SELECT origin AS customer_id, min(target) AS group_id, count(*) AS group_size
  FROM (FROM reaches INTERSECT SELECT target, origin FROM reaches)
  GROUP BY ALL
), inside AS (
  SELECT a.group_id, count(*) AS inner_transfers, sum(amount_cad) AS inner_amount
  FROM links
  JOIN members a ON a.customer_id = sender
  JOIN members b ON b.customer_id = receiver AND a.group_id = b.group_id
  GROUP BY ALL
)
SELECT * FROM members JOIN inside USING (group_id)
