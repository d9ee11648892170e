SELECT group_name, partition_id, arg_max(next_offset, commit_id) AS next_offset
FROM offset_commits
GROUP BY ALL
