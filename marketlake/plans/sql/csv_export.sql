SELECT user_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(email, '') AS email,
       nullif(phone, '') AS phone, created_at, zone_id, nullif(acquisition_channel, '') AS acquisition_channel,
       referred_by_user_id, nullif(platform, '') AS platform, nullif(segment, '') AS segment, work_zone_id, lat, lng
FROM diners
