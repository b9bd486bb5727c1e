-- actions and devices per page and next page
SELECT pgid, npgid, count(*) AS actions, count(DISTINCT mid) AS devices FROM action_log GROUP BY 1, 2
