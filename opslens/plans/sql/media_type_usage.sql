-- Per media type: users, media entries, enabled entries and distinct recipients.
WITH m AS (SELECT userid, unnest(medias) AS m FROM access_users),
r AS (SELECT m.mediatypeid AS t, unnest(m.sendto) AS s FROM m)
SELECT m.mediatypeid, count(DISTINCT userid) AS users, count(*) AS media,
    count(*) FILTER (WHERE m.active = 0) AS enabled_media,
    coalesce((SELECT count(DISTINCT s) FROM r WHERE r.t = m.mediatypeid), 0) AS recipients
FROM m GROUP BY m.mediatypeid
