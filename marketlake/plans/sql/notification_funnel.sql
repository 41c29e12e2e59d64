SELECT channel, type, count(*) AS sent, count(opened_at) AS opened, count(converted_at) AS converted,
       count(opened_at) / count(*)::DOUBLE AS open_rate, count(converted_at) / count(*)::DOUBLE AS conversion_rate
FROM customer_contacts WHERE kind = 'notification' GROUP BY ALL
