SELECT *, try(decode(payload)) AS message FROM topic_records
