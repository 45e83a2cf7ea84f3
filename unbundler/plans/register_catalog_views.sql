-- Row counts of the two catalog views.
SELECT 'bundle_item_totals' AS view_name,
  (SELECT COUNT(*) FROM (SELECT i.bundle_id, b.bundle_upc FROM bundle_item i JOIN bundle b ON i.bundle_id = b.bundle_id
                         GROUP BY 1, 2)) AS row_count
UNION ALL
SELECT 'bundle_lines',
  (SELECT COUNT(*) FROM bundle b JOIN bundle_item i ON b.bundle_id = i.bundle_id
                    JOIN bundle_distributor d ON d.bundle_id = b.bundle_id)
