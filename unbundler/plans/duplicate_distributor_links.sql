-- Bundles with more than one distributor row.
SELECT bundle_id, COUNT(*) AS link_rows, COUNT(DISTINCT bundle_dist_id) AS distributors,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT bundle_dist_id, bundle_dist_name, bundle_dist_acct
                                     FROM bundle_distributor x WHERE x.bundle_id = d.bundle_id)) AS identical_rows
FROM bundle_distributor d WHERE bundle_id IS NOT NULL
GROUP BY bundle_id HAVING COUNT(*) > 1
