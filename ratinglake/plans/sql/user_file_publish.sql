SELECT texts['user_id'] AS user_id, texts['name'] AS name, ints['review_count'] AS review_count,
    ints['useful'] AS useful, ints['funny'] AS funny, ints['cool'] AS cool,
    texts['friends'] AS friends, ints['fans'] AS fans, numbers['average_stars'] AS average_stars,
    ints['compliment_hot'] AS compliment_hot, ints['compliment_more'] AS compliment_more,
    ints['compliment_profile'] AS compliment_profile, ints['compliment_cute'] AS compliment_cute,
    ints['compliment_list'] AS compliment_list, ints['compliment_note'] AS compliment_note,
    ints['compliment_plain'] AS compliment_plain, ints['compliment_cool'] AS compliment_cool,
    ints['compliment_funny'] AS compliment_funny, ints['compliment_writer'] AS compliment_writer,
    ints['compliment_photos'] AS compliment_photos
FROM line_fields WHERE entity = 'user'
